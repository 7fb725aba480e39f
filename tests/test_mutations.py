"""Tests for store state after onboarding, repricing, deletion and archival. All PII is synthetic."""

import getpass
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import LOOKUPS
from tests.support import (
    assert_matches_sql,
    row_multiset,
    bind_sql_arguments,
    lookup,
    get_reference_sql,
    stopped_in,
    collect_tuples,
    written_plans,
)
from tillkeeper.jobs import mutations
from tillkeeper.jobs.auditing import LOCAL_AUDIT_ID_OFFSET
from tillkeeper.operators import archival, replay
from tillkeeper.plans import changes, upkeep
from tillkeeper.sources import files
from tillkeeper.sources.schemas import TRACKED_TABLES
from tillkeeper.sources.scratch import materialize
from tillkeeper.sources.store import Store, append
from tillkeeper.sources.tables import read_table

NOW = datetime(2014, 7, 1)


def test_customer_request_outcome_is_first_failed_validation(spark, shop):
    cases = [
        (dict(first_name=" ", email_address="none"), "blank_first_name"),
        (dict(last_name=None, email_address="a@x.y"), "blank_last_name"),
        (dict(email_address="a.b@c"), "invalid_email"),
        (dict(email_address="OLD@x.y ", address_line1=""), "duplicate_email"),
        (dict(email_address="a@x.y", address_line1=""), "blank_address"),
        (dict(email_address="a@x.y", country_region=None), "unknown_state"),
        (dict(email_address="a@x.y", city="x" * 31), "too_long"),
        (dict(email_address="a@x.y", first_name="\t", city="x" * 30), "accepted"),
        (dict(email_address="A@X.Y", state_province="Nowhere"), "duplicate_email"),
        (dict(email_address="@."), "accepted"),
    ]
    data_dir = shop(
        lookups=LOOKUPS,
        persons=[dict(business_entity_id=1, emails=["old@x.y"])],
        customer_requests=[row | dict(request_id=n) for n, (row, _) in enumerate(cases)]
        * 2,
    )
    outcomes = lookup(
        changes.validate_customer_requests(spark, data_dir), "request_id", "outcome"
    )
    assert outcomes == {
        request_id: outcome for request_id, (_, outcome) in enumerate(cases)
    }


def test_country_defaults_only_when_column_is_missing(spark, shop):
    request = dict(request_id=1, email_address="a@x.y", country_region=None)
    data_dir = shop(lookups=LOOKUPS, customer_requests=[request])
    path = Path(data_dir, "customer_requests.parquet")
    pq.write_table(pq.read_table(path).drop_columns("country_region"), path)
    assert collect_tuples(changes.validate_customer_requests(spark, data_dir)) == [
        (1, "accepted", 8)
    ]


def test_onboarding_inserts_linked_and_audited_rows_idempotently(spark, shop):
    data_dir = shop(
        lookups=[row for row in LOOKUPS if row["lookup_name"] != "Cell"],
        persons=[dict(business_entity_id=40, addresses=[dict(address_id=70), None])],
        customer_accounts=[dict(customer_id=999_999_999)],
        customer_requests=[
            dict(request_id=n, email_address="a@x.y", phone="5") for n in (2, 1)
        ],
    )
    store = Store(spark, base_dir=data_dir)
    requests_df = read_table(spark, data_dir, "customer_requests")
    mutations.onboard_customers(store, requests_df, NOW)
    resubmitted_df = requests_df.union(
        requests_df.withColumn("request_id", requests_df.request_id + 2)
    )
    assert mutations.onboard_customers(store, resubmitted_df, NOW).isEmpty()

    (person,) = store.read("persons").filter("business_entity_id <> 40").collect()
    (account,) = store.read("customer_accounts").filter("person_id = 41").collect()
    assert person[:7] == (41, "IN", False, "Bo", "Lee", 0, ["a@x.y"])
    assert person.phones == [("5", 11)]
    assert person.addresses == [(71, 13, "1 High St", None, 8, None)]
    assert account[:5] == (10**9, 41, None, None, "AC1000000000")
    assert person.modified_date == account.modified_date == NOW
    assert uuid.UUID(person.rowguid) != uuid.UUID(account.rowguid)
    assert collect_tuples(store.read("audit_log"), "action_user", "description") == [
        ("clerk", "New customer added with CustomerID: 1000000000")
    ]
    rejected = lookup(store.read("rejected_customer_requests"), "request_id", "outcome")
    assert rejected == dict.fromkeys([2, 3, 4], "duplicate_email")


def test_onboarding_requires_home_address_type(spark, shop):
    data_dir = shop(
        lookups=[row for row in LOOKUPS if row["kind"] != "address_type"],
        customer_requests=[dict(request_id=1, email_address="a@x.y")],
    )
    with pytest.raises(ValueError, match="Home"):
        changes.onboard_customers(spark, data_dir)


def test_deleted_customer_ids_are_not_reused(spark, shop, tmp_path):
    data_dir = shop(
        lookups=LOOKUPS,
        customer_accounts=[dict(customer_id=1), dict(customer_id=2)],
        customer_requests=[dict(request_id=1, email_address="a@x.y")],
    )
    changes.delete_listed_customers(
        spark, data_dir, f"{data_dir}/customer_accounts.parquet", str(tmp_path)
    )
    assert collect_tuples(
        changes.onboard_customers(spark, data_dir, str(tmp_path)), "customer_id"
    ) == [(3,)]


def test_price_requests_apply_in_order_with_audit_and_alerts(spark, shop):
    prices = ["110", "110", "100", "110.01", "-1", "0", "50"]
    data_dir = shop(
        products=[dict(product_id=1, list_price=100)],
        price_requests=[
            dict(
                request_id=n,
                product_name="BELL ",
                new_price=p,
                requested_at=NOW - timedelta(n),
            )
            for n, p in reversed(list(enumerate(prices)))
        ],
    )
    store = Store(spark, base_dir=data_dir)
    requests_df = read_table(spark, data_dir, "price_requests")
    with stopped_in(files, "create_text"):
        mutations.update_prices(store, requests_df)
    assert Store(spark, store.location).tables == []

    applied_df = mutations.update_prices(store, requests_df)
    assert mutations.update_prices(store, requests_df).isEmpty()
    alerts = lookup(applied_df, "request_id", "price_alert")
    assert alerts == {0: False, 2: False, 3: True, 5: True, 6: False}
    (product,) = store.read("products").collect()
    assert (product.list_price, product.modified_date) == (50, NOW - timedelta(6))
    assert lookup(store.read("rejected_price_requests"), "request_id", "outcome") == {
        1: "unchanged_price",
        4: "invalid_price",
    }
    assert collect_tuples(store.read("audit_log"), "action_type") == [("UPDATE",)] * 5
    assert sorted(collect_tuples(store.read("alert_outbox"), "statement_id")) == [
        (3,),
        (4,),
    ]


def test_price_merge_is_resumable_and_idempotent_across_batch_counts(
    spark, odd_dir, tmp_path
):
    merge = changes.merge_price_batches
    store_dir = str(tmp_path)
    with stopped_in(Store, "publish", lambda store, *_: store.version == 1):
        merge(spark, odd_dir, store_dir, batches=5)
    merge(spark, odd_dir, store_dir, batches=1)
    assert_matches_sql(
        merge(spark, odd_dir, store_dir, batches=2), get_reference_sql(merge), odd_dir
    )
    assert Store(spark, store_dir).version == 2


@pytest.mark.parametrize(("factor", "alerts"), [("1.10", 0), ("0.5", 1)])
def test_price_scaling_is_audited_as_single_statement(spark, shop, factor, alerts):
    products = [
        dict(product_id=n, list_price=price) for n, price in enumerate([100, 200, 0, 7])
    ]
    store = Store(spark, base_dir=shop(products=products))
    mutations.scale_prices(store, F.col("list_price") != 7, Decimal(factor), "ops", NOW)
    assert lookup(store.read("products"), "product_id", "list_price") == {
        0: 100 * Decimal(factor),
        1: 200 * Decimal(factor),
        2: 0,
        3: 7,
    }
    assert sorted(collect_tuples(store.read("audit_log"), "record_id")) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert store.read("alert_outbox").count() == alerts


def test_delete_emits_single_alert_only_when_rows_are_removed(spark, shop):
    store = Store(
        spark, base_dir=shop(customer_accounts=[dict(customer_id=n) for n in range(3)])
    )
    keys_df = spark.range(9).selectExpr("id % 3 + 1 AS customer_id")
    assert mutations.delete_customers(store, keys_df, "ops", NOW).count() == 2
    assert mutations.delete_customers(store, keys_df, "ops", NOW).count() == 0
    assert collect_tuples(store.read("customer_accounts"), "customer_id") == [(0,)]
    assert collect_tuples(store.read("alert_outbox"), "subject") == [
        ("CRITICAL: Customer Record Deleted",)
    ]


def test_archival_previews_by_default_and_purges_every_archived_id(spark, shop):
    last_order_dates = {1: "2011-07-01", 2: "2011-06-30 23:59:59.999999"}
    data_dir = shop(
        customer_accounts=[dict(customer_id=n) for n in (1, 2, 3)],
        order_headers=[
            dict(sales_order_id=n, customer_id=n, order_date=day)
            for n, day in last_order_dates.items()
        ],
    )
    store = Store(spark, base_dir=data_dir)
    original_df = store.read("customer_accounts")
    assert collect_tuples(mutations.archive_customers(store, "ops", NOW).counts()) == [
        (2, 2, 0, 3)
    ]
    assert files.list_names(spark, store.location) == []

    first_run = mutations.archive_customers(store, "ops", NOW, preview=False)
    store.publish(append("customer_accounts", original_df.filter("customer_id > 1")))
    second_run = mutations.archive_customers(
        store, "ops", NOW, months=48, preview=False
    )
    assert collect_tuples(first_run.counts().union(second_run.counts())) == [
        (2, 2, 2, 1),
        (1, 2, 3, 1),
    ]
    assert lookup(second_run.archive, "archive_id", "customer_id") == {1: 2, 2: 3, 3: 3}
    statement_ids = lookup(store.read("audit_log"), "audit_id", "source_no")
    assert [statement_ids[LOCAL_AUDIT_ID_OFFSET + seq] for seq in (1, 2, 3, 4)] == [
        1,
        1,
        2,
        2,
    ]
    assert (
        store.read("alert_outbox").count(),
        store.read("order_headers").count(),
    ) == (2, 2)


@pytest.mark.parametrize("shared", [False, True])
def test_archival_runs_can_share_orders_scan_with_null_and_duplicate_ids(
    spark, shop, shared
):
    orders = [
        (1, "2014-01-01"),
        (2, "2011-01-01"),
        (2, None),
        (3, None),
        (None, "2014-01-01"),
    ]
    data_dir = shop(
        customer_accounts=[dict(customer_id=n) for n in (1, 2, 2, 3, 4, None)],
        order_headers=[
            dict(sales_order_id=1, customer_id=n, order_date=day) for n, day in orders
        ],
    )
    store = Store(spark, base_dir=data_dir)
    last_orders_df = (
        materialize(archival.get_last_order_dates(store.read("order_headers")))
        if shared
        else None
    )
    with written_plans() as plans:
        first_run, second_run = (
            mutations.archive_customers(
                store, "ops", NOW, months, preview=False, last_orders=last_orders_df
            )
            for months in (48, 36)
        )
    assert collect_tuples(first_run.counts().union(second_run.counts())) == [
        (3, 2, 3, 4),
        (3, 2, 6, 2),
    ]
    assert set(collect_tuples(second_run.accounts, "customer_id")) == {(1,), (None,)}
    assert sum("order_headers.parquet" in plan for plan in plans[spark]) == (
        0 if shared else 2
    )


@pytest.mark.parametrize(
    "arguments", [dict(months=0), dict(months=None), dict(preview=None)]
)
def test_archival_rejects_invalid_arguments(spark, empty_dir, arguments):
    with pytest.raises(ValueError):
        changes.archive_inactive_customers(spark, empty_dir, **arguments)


def test_change_log_replay_matches_tables_after_daily_job_resumes(
    spark, odd_dir, tmp_path
):
    run_job = changes.run_daily_changes
    store_dir = str(tmp_path)
    with stopped_in(mutations, "update_prices"):
        bind_sql_arguments(run_job)(spark, odd_dir, store_dir)
    assert_matches_sql(
        bind_sql_arguments(run_job)(spark, odd_dir, store_dir),
        get_reference_sql(run_job),
        odd_dir,
    )
    assert collect_tuples(
        upkeep.get_job_history(spark, store_dir), "step_name", "outcome"
    ) == [
        ("onboarding", "succeeded"),
        ("repricing", "failed"),
        ("repricing", "succeeded"),
        ("archival", "succeeded"),
    ]

    store = Store(spark, store_dir)
    snapshots = {
        table: read_table(spark, odd_dir, table.name) for table in TRACKED_TABLES
    }
    assert (
        collect_tuples(replay.find_log_gaps(snapshots, store.read("change_log"))) == []
    )
    for table, snapshot_df in snapshots.items():
        replayed_df = replay.replay(snapshot_df, store.read("change_log"), table).drop(
            "last_seq"
        )
        assert row_multiset(replayed_df) == row_multiset(store.read(table.name))


def test_price_request_by_duplicate_product_name_is_ambiguous(spark, shop):
    data_dir = shop(
        products=[
            dict(product_id=n, product_name=name)
            for n, name in enumerate(["Cap", "CAP ", " Cap"])
        ],
        price_requests=[
            dict(request_id=1, product_name="cap", new_price=5),
            dict(request_id=2, product_name=" cap", new_price=5),
            dict(request_id=3, product_name="cap", new_price=5, product_id=1),
            dict(request_id=4, product_name=" cap", new_price=5, product_id=9),
        ],
    )
    assert sorted(collect_tuples(changes.validate_price_requests(spark, data_dir))) == [
        (1, "ambiguous_name", None, None),
        (2, "accepted", 2, 10),
        (3, "accepted", 1, 10),
        (4, "product_not_found", None, None),
    ]


def test_late_price_requests_are_applied_or_stored_as_superseded(spark, shop, tmp_path):
    products = [dict(product_id=n) for n in (1, 2, 3)]
    requests = [
        dict(request_id=n, product_id=product_id, new_price=100 + n)
        for n, product_id in ((5, 1), (2, 2), (3, 1), (8, 3))
    ]
    for received_requests in (requests[:1], requests, requests):
        data_dir = shop(products=products, price_requests=received_requests)
        merged_df = changes.merge_price_batches(
            spark, data_dir, str(tmp_path), batches=1
        )
    assert lookup(merged_df, "product_id", "list_price") == {1: 105, 2: 102, 3: 108}
    processed_df = Store(spark, str(tmp_path)).read("merged_price_requests")
    outcomes = lookup(processed_df, "request_id", "outcome")
    assert outcomes == {2: "accepted", 3: "superseded", 5: "accepted", 8: "accepted"}


def test_second_daily_run_processes_only_new_requests(spark, shop, tmp_path):
    price_requests = [dict(request_id=n, product_id=n, new_price=n) for n in (2, 1, 3)]
    tables = dict(lookups=LOOKUPS, products=[dict(product_id=n) for n in (1, 2, 3)])
    customer_request = dict(request_id=1, email_address="a@x.y")
    changes.run_daily_changes(
        spark, shop(price_requests=price_requests[:1], **tables), str(tmp_path)
    )
    updated_dir = shop(
        price_requests=price_requests, customer_requests=[customer_request], **tables
    )
    changes.run_daily_changes(spark, updated_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert lookup(store.read("products"), "product_id", "list_price") == {
        1: 1,
        2: 2,
        3: 3,
    }
    assert (
        store.read("customer_accounts").count(),
        store.read("audit_log").count(),
    ) == (1, 4)


def test_price_scaling_accepts_custom_condition_and_audits_current_user_and_time(
    spark, shop, tmp_path
):
    data_dir = shop(products=[dict(product_id=n) for n in (706, 707)])
    start_time = datetime.now()
    scaled_df = changes.scale_product_prices(
        spark,
        data_dir,
        str(tmp_path),
        condition="product_id = 707",
        factor=Decimal("1.2"),
    )
    assert lookup(scaled_df, "product_id", "list_price") == {706: 10, 707: 12}
    (audit_row,) = Store(spark, str(tmp_path)).read("audit_log").collect()
    assert audit_row.action_user == getpass.getuser()
    assert start_time <= audit_row.action_date_time <= datetime.now()
