"""Validated mutations of a store's customer and product tables.

Every job publishes its updated tables together with its change log rows, audit rows and alerts.
Requests are stored with their outcomes, so a replayed request is not processed twice.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.jobs import auditing
from tillkeeper.jobs.incremental import get_high_water_marks, filter_unseen_rows
from tillkeeper.operators import archival, audit, onboarding, pricing
from tillkeeper.operators.changes import (
    to_change_feed,
    with_statement_metadata,
    row_image,
)
from tillkeeper.operators.ordered import lag_row, with_window_measures, with_row_number
from tillkeeper.operators.rows import row_counts, union_all
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.schemas import CHANGE_LOG, CUSTOMERS, PRODUCTS, TrackedTable
from tillkeeper.sources.scratch import materialize, scratch_scope
from tillkeeper.sources.store import Store, TableWrite, WriteResult, append, replace

log = logging.getLogger(__name__)

ARCHIVE = "customer_archive"
ONBOARDED = "onboarded_customers"
REJECTED_SIGN_UPS = "rejected_customer_requests"
PRICE_UPDATES = "price_updates"
REJECTED_PRICES = "rejected_price_requests"
HANDLED_SIGN_UPS = (ONBOARDED, REJECTED_SIGN_UPS)
HANDLED_PRICES = (PRICE_UPDATES, REJECTED_PRICES)

_LAST_STATEMENT = "last_statement_no"


@dataclass(frozen=True)
class ArchiveRun:
    """The customer ids a run archived and deleted (or would, in a preview) and its final tables."""

    archived: DataFrame
    deleted: DataFrame
    archive: DataFrame
    accounts: DataFrame

    def counts(self) -> DataFrame:
        """Return one row with the archived and deleted counts and the final table row counts."""
        return row_counts(
            customers_archived=self.archived,
            customers_deleted=self.deleted,
            archive_rows=self.archive,
            customers_left=self.accounts,
        )


@scratch_scope()
def onboard_customers(
    store: Store, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Create a person and an account for each valid new request, and return those requests."""
    return store.publish(*onboarding_writes(store, requests, run_time))[ONBOARDED]


def onboarding_writes(
    store: Store, requests: DataFrame, run_time: datetime
) -> list[TableWrite]:
    """Build all the table writes needed to onboard the requests."""
    persons, accounts, lookups = map(store.read, ("persons", CUSTOMERS.name, "lookups"))
    new_requests = filter_unseen_rows(
        store, requests, ["request_id"], *HANDLED_SIGN_UPS
    )
    validated = materialize(
        onboarding.validate_requests(new_requests, persons, lookups)
    )
    is_accepted = F.col("outcome") == onboarding.ACCEPTED

    onboarded = onboarding.assign_ids(
        validated.filter(is_accepted), lookups, _get_highest_ids(store)
    )
    new_accounts = onboarding.with_account_columns(onboarded, run_time)
    inserts = _with_statement_per_request(
        new_accounts, F.col("position") + _get_last_seq(store), "modified_date"
    )
    return [
        append(ONBOARDED, onboarded.select(store.read(ONBOARDED).columns)),
        append(REJECTED_SIGN_UPS, validated.filter(~is_accepted)),
        append(
            "persons",
            onboarding.build_person_rows(onboarded, run_time).to(persons.schema),
        ),
        append(CUSTOMERS.name, new_accounts.select(accounts.columns)),
        *_change_writes(
            to_change_feed(inserts, CUSTOMERS, new_row=row_image(CUSTOMERS)),
            auditing.SIGN_UP,
        ),
    ]


@scratch_scope()
def update_prices(store: Store, requests: DataFrame) -> DataFrame:
    """Apply the new valid requests in request_id order; return each with its old and new price."""
    products = store.read(PRODUCTS.name)
    new_requests = filter_unseen_rows(store, requests, ["request_id"], *HANDLED_PRICES)
    validated = materialize(pricing.validate_requests(new_requests, products))
    is_accepted = F.col("outcome") == pricing.ACCEPTED
    accepted = validated.filter(is_accepted)

    price_history = with_row_number(
        _build_price_history(accepted, products),
        "seq",
        "request_id",
        _get_last_seq(store),
    )
    updates = _with_statement_per_request(price_history, F.col("seq"), "modified_date")
    changes = to_change_feed(
        updates,
        PRODUCTS,
        row_image(
            PRODUCTS,
            list_price=F.col("old_list_price"),
            modified_date=F.col("old_modified_date"),
        ),
        row_image(PRODUCTS),
        assigned=["list_price", "modified_date"],
    )
    report = price_history.select(
        "request_id",
        "product_id",
        "product_name",
        "old_list_price",
        F.col("list_price").alias("new_list_price"),
        "modified_date",
        audit.needs_price_alert(F.col("old_list_price"), F.col("list_price")).alias(
            "price_alert"
        ),
    )
    return store.publish(
        replace(PRODUCTS.name, pricing.reprice(products, accepted).drop("requests")),
        append(PRICE_UPDATES, report),
        append(REJECTED_PRICES, validated.filter(~is_accepted)),
        *_change_writes(changes, auditing.PRICE_REQUEST),
    )[PRICE_UPDATES]


@scratch_scope()
def scale_prices(
    store: Store, condition: Column, factor: Decimal, user: str, run_time: datetime
) -> DataFrame:
    """Multiply the price of all matching products in one statement, without any validation.

    Returns all products after the update, each with its old_list_price and an `assigned` flag.
    """
    products = store.read(PRODUCTS.name)
    scaled = pricing.scale_prices(products, condition, Decimal(str(factor)))
    changes = to_change_feed(
        _stamp_next_statement(
            store, scaled.filter("assigned"), PRODUCTS, user, run_time
        ),
        PRODUCTS,
        row_image(PRODUCTS, list_price=F.col("old_list_price")),
        row_image(PRODUCTS),
        assigned=["list_price"],
    )
    _publish_statement(
        store, changes, replace(PRODUCTS.name, scaled.select(products.columns))
    )
    return scaled


@scratch_scope()
def delete_customers(
    store: Store, keys: DataFrame, user: str, run_time: datetime
) -> DataFrame:
    """Delete the accounts with a customer_id in `keys` in one statement, retaining their orders.

    Duplicate and unknown keys are ignored. Returns the audit rows written.
    """
    return _delete_customer_rows(store, keys, user, run_time)[auditing.AUDIT_LOG]


def archive_customers(
    store: Store,
    user: str,
    run_time: datetime,
    months: int = 36,
    preview: bool = True,
    spare: DataFrame | None = None,
    last_orders: DataFrame | None = None,
) -> ArchiveRun:
    """Move accounts without an order in `months` to the archive. `preview` makes this a dry run.

    Every account whose id is in the archive is deleted, including those archived by earlier runs,
    so the two counts can differ. Accounts with a customer_id in `spare` are not archived.

    If the store's orders do not change between runs, avoid rescanning them by passing the
    materialized result of `archival.get_last_order_dates` as `last_orders`.
    """
    if None in (user, run_time, preview):
        raise ValueError("user, run_time and preview must not be None")
    accounts = store.read(CUSTOMERS.name)
    archive = store.read(ARCHIVE)
    orders = store.read("order_headers") if last_orders is None else last_orders
    inactive = archival.find_inactive_accounts(accounts, orders, run_time, months)
    if spare is not None:
        inactive = inactive.join(spare, "customer_id", "left_anti")
    if preview:
        to_delete = accounts.join(
            _customer_ids(archive, inactive), "customer_id", "left_semi"
        )
        return ArchiveRun(
            _customer_ids(inactive), _customer_ids(to_delete), archive, accounts
        )

    with scratch_scope():
        entries = build_archive_entries(store, inactive, user, run_time, months)
        archived_ids = _customer_ids(archive, entries)
        write_result = _delete_customer_rows(
            store, archived_ids, user, run_time, append(ARCHIVE, entries)
        )
    run = ArchiveRun(
        _customer_ids(write_result[ARCHIVE]),
        write_result[CHANGE_LOG].select(F.col("record_id").alias("customer_id")),
        store.read(ARCHIVE),
        store.read(CUSTOMERS.name),
    )
    if log.isEnabledFor(logging.INFO):
        log.info("archival finished: %s", run.counts().first().asDict())
    return run


def build_archive_entries(
    store: Store, accounts: DataFrame, user: str, run_time: datetime, months: int
) -> DataFrame:
    """Build the rows to append to the store's archive for the given accounts."""
    high_water_marks = get_high_water_marks(
        store, "archive_counter", {ARCHIVE: [F.col("archive_id")]}
    )
    reason = f"Inactive for over {months} months"
    return archival.build_archive_rows(
        accounts, reason, user, run_time, high_water_marks.get("archive_id", 0)
    )


def get_statement_count(store: Store) -> int:
    """Count the scale, delete and archive statements run, including those that affected no rows."""
    statement_no = F.when(
        F.col("origin") == auditing.STATEMENT, F.col("source_no")
    ).alias("number")
    high_water_marks = get_high_water_marks(
        store, "statement_counter", {auditing.AUDIT_LOG: [statement_no]}
    )
    return max(high_water_marks.get("number", 0), store.notes.get(_LAST_STATEMENT, 0))


def _delete_customer_rows(
    store: Store,
    keys: DataFrame,
    user: str,
    run_time: datetime,
    *extra_writes: TableWrite,
) -> WriteResult:
    accounts = store.read(CUSTOMERS.name)
    ids = keys.select("customer_id").distinct()
    to_delete = accounts.join(ids, "customer_id", "left_semi")
    deletes = _stamp_next_statement(store, to_delete, CUSTOMERS, user, run_time)
    changes = to_change_feed(deletes, CUSTOMERS, old_row=row_image(CUSTOMERS))
    remaining = accounts.join(deletes, "customer_id", "left_anti")
    return _publish_statement(
        store, changes, replace(CUSTOMERS.name, remaining), *extra_writes
    )


def _stamp_next_statement(
    store: Store, df: DataFrame, table: TrackedTable, user: str, run_time: datetime
) -> DataFrame:
    with_metadata = with_statement_metadata(
        df, table, user, run_time, _get_last_seq(store)
    )
    return with_metadata.withColumn(
        "source_no", F.lit(get_statement_count(store) + 1).cast("long")
    )


def _publish_statement(
    store: Store, changes: DataFrame, *writes: TableWrite
) -> WriteResult:
    notes = {_LAST_STATEMENT: get_statement_count(store) + 1}
    return store.publish(
        *writes, *_change_writes(changes, auditing.STATEMENT), notes=notes
    )


def _build_price_history(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product row after each accepted request, with its previous price and timestamp."""
    requests = accepted.select(
        "request_id",
        "requested_by",
        "requested_at",
        "new_price",
        F.col("resolved_product_id").alias("product_id"),
        F.col("current_price").alias("old_list_price"),
    )
    with_previous = with_window_measures(
        requests, ["product_id"], ["request_id"], before=lag_row("requested_at")
    )
    return (
        skew_aware_join(with_previous, products, "product_id", keys_like=requests)
        .withColumn(
            "old_modified_date", F.coalesce("before.requested_at", "modified_date")
        )
        .drop("before", "list_price", "modified_date")
        .withColumnsRenamed(
            {"new_price": "list_price", "requested_at": "modified_date"}
        )
    )


def _with_statement_per_request(
    requests: DataFrame, seq: Column, time_column: str
) -> DataFrame:
    return requests.withColumns(
        {
            "seq": seq,
            "statement_id": seq,
            "source_no": F.col("request_id"),
            "action_user": F.col("requested_by"),
            "action_ts": F.col(time_column),
        }
    )


def _change_writes(changes: DataFrame, origin: str) -> list[TableWrite]:
    """Build the change log and audit writes for newly sequenced changes."""
    return [
        append(CHANGE_LOG, changes.drop("source_no")),
        *auditing.local_audit_writes(changes, origin),
    ]


def _customer_ids(*tables: DataFrame) -> DataFrame:
    return union_all(table.select("customer_id") for table in tables)


def _get_highest_ids(store: Store) -> onboarding.MaxIds:
    """Return max ids, including deleted ones, so new customers inherit no orders or archive rows."""
    logged_id = F.when(F.col("table_name") == CUSTOMERS.feed_name, F.col("record_id"))
    max_address_id = F.array_max("addresses.address_id").alias("address_id")
    id_columns = {
        CUSTOMERS.name: [F.col("customer_id")],
        ARCHIVE: [F.col("customer_id")],
        CHANGE_LOG: [logged_id.alias("customer_id")],
        "persons": [F.col("business_entity_id"), max_address_id],
    }
    return onboarding.MaxIds(**get_high_water_marks(store, "id_counters", id_columns))


def _get_last_seq(store: Store) -> int:
    return get_high_water_marks(store, "seq_counter", {CHANGE_LOG: [F.col("seq")]}).get(
        "seq", 0
    )
