"""Incremental monthly sales aggregates that remain exact with late-arriving orders.

A companion table tracks each month's distinct buyers. Every batch is checked against that table
for the months it covers, which makes the distinct customer count additive across batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import month_label
from tillkeeper.functions.money import sum_money
from tillkeeper.jobs.incremental import filter_unseen_rows, upsert
from tillkeeper.operators.sales import with_line_totals, with_sales_month
from tillkeeper.sources.scratch import materialize, scratch_scope
from tillkeeper.sources.store import Store, TableWrite, append

MONTHLY_SALES = "monthly_sales"
LOADED_ORDERS = "loaded_orders"
MONTH_KEYS = ("sales_year", "sales_month")


@scratch_scope()
def load_orders(
    store: Store, load_no: int, orders: DataFrame, lines: DataFrame
) -> None:
    """Add a load's orders that have order lines to the monthly sales totals.

    Processed order ids are published with the totals, so replaying a load adds only the orders not
    yet counted, regardless of when they were entered. All lines of an order must arrive together.
    """
    sales = orders.select("sales_order_id", "order_date", "customer_id", "total_due")
    new_orders = filter_unseen_rows(store, sales, ["sales_order_id"], LOADED_ORDERS)
    load_no_col = F.lit(load_no)
    facts = materialize(with_line_totals(new_orders, lines)).withColumns(
        {
            "total_units_sold": F.col("units"),
            "first_load": load_no_col,
            "last_load": load_no_col,
        }
    )
    if MONTHLY_SALES in store and facts.isEmpty():
        return
    extras = {"total_units_sold": F.sum, "first_load": F.min, "last_load": F.max}
    store.publish(
        *monthly_total_writes(store, MONTHLY_SALES, facts, extras=extras),
        append(LOADED_ORDERS, facts.select("sales_order_id")),
    )


def monthly_total_writes(
    store: Store,
    table: str,
    orders: DataFrame,
    dimensions: Sequence[str] = (),
    extras: dict[str, Callable] | None = None,
) -> list[TableWrite]:
    """Build the writes that merge new `orders` into their monthly totals.

    `table` has one row per month and combination of `dimensions`. `extras` maps additional columns
    of `orders` to aggregate functions, which must also be able to re-aggregate their own results.
    """
    group_keys = [*MONTH_KEYS, *dimensions]
    month_col = month_label(*MONTH_KEYS)
    total_orders = F.sum("total_orders").alias("total_orders")
    other_aggs = [
        sum_money("total_revenue").alias("total_revenue"),
        *(agg_fn(name).alias(name) for name, agg_fn in (extras or {}).items()),
    ]
    batch = (
        with_sales_month(orders)
        .withColumns({"total_orders": F.lit(1), "total_revenue": F.col("total_due")})
        .groupBy(*group_keys, "customer_id")
        .agg(total_orders, *other_aggs)
    )
    buyers_table = f"{table}_buyers"
    batch = materialize(
        _with_is_new(batch, store, buyers_table, [*group_keys, "customer_id"])
    )

    def merge_totals(existing: DataFrame | None) -> DataFrame:
        partial_totals = batch.withColumn(
            "unique_customers", F.col("is_new").cast("long")
        )
        if existing is not None:
            partial_totals = partial_totals.select(existing.columns).union(existing)
        unique_customers = F.sum("unique_customers").alias("unique_customers")
        return partial_totals.groupBy(group_keys).agg(
            total_orders, unique_customers, *other_aggs
        )

    new_buyers = batch.filter("is_new").select(
        month_col.alias("month"), *group_keys, "customer_id"
    )
    return [
        upsert(store, table, batch, month_col, merge_totals),
        append(buyers_table, new_buyers.sortWithinPartitions("month")),
    ]


def _with_is_new(
    batch: DataFrame, store: Store, buyers_table: str, join_keys: list[str]
) -> DataFrame:
    if buyers_table not in store:
        return batch.withColumn("is_new", F.lit(True))
    batch = materialize(batch)
    months = [
        row[0] for row in batch.select(month_label(*MONTH_KEYS)).distinct().collect()
    ]
    existing_buyers = store.read(buyers_table).filter(F.col("month").isin(months))
    return (
        batch.join(existing_buyers, join_keys, "left")
        .withColumn("is_new", F.isnull("month"))
        .drop("month")
    )
