"""Identify inactive customers and assess the impact of archiving them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.dates import minus_months, moment, month_number
from tillkeeper.functions.money import sum_money
from tillkeeper.operators.customers import summarize_purchases, with_person
from tillkeeper.operators.ordered import with_row_number

ARCHIVED_COLUMNS = (
    "customer_id",
    "person_id",
    "store_id",
    "territory_id",
    "account_number",
)


def validate_inactivity_months(months: int) -> None:
    """Raise ValueError unless the inactivity threshold is a positive integer."""
    if not isinstance(months, int) or isinstance(months, bool) or months < 1:
        raise ValueError(f"months must be a whole number of at least 1, not {months!r}")


def get_last_order_dates(orders: DataFrame) -> DataFrame:
    """Return (customer_id, last_order_date), the only order data that archival needs."""
    return summarize_purchases(orders).select("customer_id", "last_order_date")


def find_inactive_accounts(
    accounts: DataFrame, orders: DataFrame, run_time: datetime, months: int = 36
) -> DataFrame:
    """Return accounts with no order in the `months` before `run_time`, with `last_order_date`.

    `orders` may be raw orders or the output of `get_last_order_dates`.
    """
    last_order_dates = (
        get_last_order_dates(orders) if "order_date" in orders.columns else orders
    )
    return accounts.join(last_order_dates, "customer_id", "left").filter(
        _is_inactive(run_time, months)
    )


def preview_inactive_customers(
    accounts: DataFrame,
    persons: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    months: int = 36,
) -> DataFrame:
    """List the customers that the archival job would remove, with the reason for each.

    Customers who never ordered come first, followed by the longest inactive.
    """
    account_keys = accounts.select("customer_id", "person_id")
    inactive_accounts = find_inactive_accounts(account_keys, orders, run_time, months)
    months_inactive = month_number(moment(run_time)) - month_number("last_order_date")
    note = F.coalesce(
        F.concat(months_inactive.cast("string"), F.lit(" months ago")),
        F.lit("Never ordered"),
    )
    return (
        with_person(inactive_accounts, persons, how="left", keys_like=account_keys)
        .select("customer_id", "first_name", "last_name", "last_order_date")
        .withColumn("inactivity_note", note)
        .orderBy("last_order_date", "customer_id")
    )


def build_archive_rows(
    accounts: DataFrame, reason: str, user: str, run_time: datetime, after_id: int = 0
) -> DataFrame:
    """Convert accounts to archive rows, with sequential archive ids starting after `after_id`."""
    numbered_accounts = with_row_number(
        accounts.select(*ARCHIVED_COLUMNS), "archive_id", "customer_id", after_id
    )
    return numbered_accounts.select(
        "archive_id",
        *ARCHIVED_COLUMNS,
        F.lit(user).alias("archived_by"),
        moment(run_time).alias("archived_date"),
        F.lit(reason).alias("archive_reason"),
    )


def compute_threshold_impact(
    accounts: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    thresholds: Sequence[int],
) -> DataFrame:
    """Compute the archival impact of each inactivity threshold, given in months.

    Also counts reactivated customers, who ordered again after a gap longer than the threshold.
    """
    # A gap of a month or more always crosses a month boundary, so orders can be pre-aggregated to
    # one row per customer and month. This bounds window partition size by the date range.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    reactivation_flags = [
        F.bool_or(
            F.col("pause_start") < minus_months(F.col("first"), F.lit(months))
        ).alias(f"back_after_{months}")
        for months in set(thresholds)
    ]
    order_history = (
        orders.groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.count("*").alias("orders"),
            F.sum("total_due").alias("revenue"),
        )
        .withColumn("pause_start", F.lag("last").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.max("last").alias("last_order_date"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            *reactivation_flags,
        )
    )
    return (
        accounts.join(order_history, "customer_id", "left")
        .agg(
            F.array(
                *(_threshold_impact_metrics(run_time, months) for months in thresholds)
            ).alias("impacts")
        )
        .select(F.inline("impacts"))
    )


def _threshold_impact_metrics(run_time: datetime, months: int) -> Column:
    is_inactive = _is_inactive(run_time, months)
    return F.struct(
        F.lit(months).alias("months_inactive"),
        F.count_if(is_inactive).alias("customers_archived"),
        F.count_if(F.col("last_order_date").isNull()).alias("never_ordered"),
        F.coalesce(F.sum(F.when(is_inactive, F.col("orders"))), F.lit(0)).alias(
            "orders_orphaned"
        ),
        sum_money(F.when(is_inactive, F.col("revenue"))).alias("revenue_orphaned"),
        F.count_if(f"back_after_{months}").alias("returned_customers"),
    )


def _is_inactive(run_time: datetime, months: int) -> Column:
    validate_inactivity_months(months)
    last_order = F.col("last_order_date")
    return last_order.isNull() | (
        last_order < minus_months(moment(run_time), F.lit(months))
    )
