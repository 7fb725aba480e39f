"""Daily job that runs onboarding, repricing and archival sequentially against one store."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment, months_before
from tillkeeper.jobs import mutations
from tillkeeper.jobs.auditing import ALERT_OUTBOX, AUDIT_LOG
from tillkeeper.jobs.incremental import filter_unseen_rows
from tillkeeper.jobs.runs import run_step
from tillkeeper.operators.archival import validate_inactivity_months
from tillkeeper.operators.changes import action_type, filter_by_tables
from tillkeeper.operators.rows import union_all
from tillkeeper.sources.schemas import CHANGE_LOG, CUSTOMERS, PRODUCTS
from tillkeeper.sources.store import Store


def run_daily_changes(
    store: Store,
    sign_ups: DataFrame,
    price_requests: DataFrame,
    user: str,
    run_time: datetime,
    inactivity_months: int = 36,
) -> None:
    """Run the daily steps in order.

    A rerun for the same day executes only the steps that are incomplete or have new requests.
    Accounts with no orders count as inactive, so those created within the last `inactivity_months`
    are excluded from archival. Otherwise new customers would be archived on the day they sign up.
    """
    validate_inactivity_months(inactivity_months)

    def run_onboarding() -> None:
        mutations.onboard_customers(store, sign_ups, run_time)

    def run_repricing() -> None:
        mutations.update_prices(store, price_requests)

    def run_archival() -> None:
        recent_customers = _customers_created_since(
            store, months_before(run_time, inactivity_months)
        )
        mutations.archive_customers(
            store,
            user,
            run_time,
            inactivity_months,
            preview=False,
            spare=recent_customers,
        )

    def make_rerun_check(
        requests: DataFrame, processed_tables: tuple[str, ...]
    ) -> Callable[[], bool]:
        return lambda: not filter_unseen_rows(
            store, requests, ["request_id"], *processed_tables
        ).isEmpty()

    run_daily_step = partial(run_step, store, f"daily {run_time.date()}")
    run_daily_step(
        "onboarding",
        run_onboarding,
        is_due_again=make_rerun_check(sign_ups, mutations.HANDLED_SIGN_UPS),
    )
    run_daily_step(
        "repricing",
        run_repricing,
        is_due_again=make_rerun_check(price_requests, mutations.HANDLED_PRICES),
    )
    run_daily_step("archival", run_archival)


def store_summary(store: Store) -> DataFrame:
    """Return (table_name, detail, row_count) for the tables maintained by the daily job."""
    all_label = F.lit("all")
    detail_columns: dict[str, Column] = {
        CUSTOMERS.name: all_label,
        "persons": all_label,
        PRODUCTS.name: all_label,
        mutations.ARCHIVE: all_label,
        mutations.REJECTED_SIGN_UPS: F.col("outcome"),
        mutations.REJECTED_PRICES: F.col("outcome"),
        AUDIT_LOG: F.concat_ws(" ", "action_type", "table_name"),
        ALERT_OUTBOX: F.col("subject"),
    }
    return (
        union_all(
            store.read(table).select(
                F.lit(table).alias("table_name"), detail.alias("detail")
            )
            for table, detail in detail_columns.items()
        )
        .groupBy("table_name", "detail")
        .agg(F.count("*").alias("row_count"))
        .orderBy("table_name", "detail")
    )


def _customers_created_since(store: Store, since: datetime) -> DataFrame:
    return (
        filter_by_tables(store.read(CHANGE_LOG), CUSTOMERS)
        .filter((action_type() == "INSERT") & (F.col("action_ts") >= moment(since)))
        .select(F.col("record_id").alias("customer_id"))
    )
