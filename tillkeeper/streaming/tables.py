"""Streaming jobs that incrementally update store tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillkeeper.functions.money import average
from tillkeeper.jobs import mutations
from tillkeeper.jobs.incremental import KeyedTable, filter_unseen_rows
from tillkeeper.jobs.sales_totals import monthly_total_writes
from tillkeeper.operators import pricing
from tillkeeper.operators.lookups import with_customer_territory
from tillkeeper.operators.replay import get_net_changes
from tillkeeper.session import run_in_parallel
from tillkeeper.sources.schemas import PRODUCTS, TrackedTable
from tillkeeper.sources.scratch import materialize
from tillkeeper.sources.store import Store, TableWrite, append
from tillkeeper.streaming import sink

VALID_PRICE_REQUESTS = "valid_price_requests"
INVALID_PRICE_REQUESTS = "invalid_price_requests"
TERRITORY_SALES = "territory_sales"


def replicate_to_standby(
    feed: DataFrame,
    snapshots: Mapping[TrackedTable, DataFrame],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Replicate the change feed to standby tables initialized from `snapshots`.

    Each row stores the seq of its latest change, and deleted records are kept as tombstones, so a
    late or duplicate change cannot overwrite a newer one or restore a deleted record.
    """

    def initialize_standby(table: TrackedTable) -> None:
        cdc_defaults = {
            "is_removed": F.lit(False),
            "last_seq": F.lit(None).cast("long"),
        }
        _standby_table(table).create(store, snapshots[table].withColumns(cdc_defaults))

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        return [
            _standby_table(table).change(get_net_changes(batch_df, table))
            for table in snapshots
        ]

    run_in_parallel(store.spark, initialize_standby, snapshots)
    changes = feed.select("seq", "table_name", "record_id", "new_row")
    return sink.start(
        "standby",
        changes,
        store,
        build_writes,
        every,
        list(map(_standby_table, snapshots)),
    )


def read_standby(store: Store, table: TrackedTable) -> DataFrame:
    """Read the current standby records with their last_seq, excluding tombstones."""
    return (
        _standby_table(table)
        .read(store)
        .filter(~F.col("is_removed"))
        .drop("is_removed")
    )


def apply_price_updates(
    requests: DataFrame, products: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a copy of `products`, pricing each from its valid request with the highest ID."""
    initial_products = products.withColumns(
        {
            "last_request_id": F.lit(None).cast("long"),
            "valid_requests": F.lit(0).cast("long"),
        }
    )
    live_table = _live_products_table()
    live_table.create(store, initial_products)

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        new_requests = filter_unseen_rows(
            store,
            batch_df,
            ["request_id"],
            VALID_PRICE_REQUESTS,
            INVALID_PRICE_REQUESTS,
        )
        resolved = materialize(
            pricing.resolve_requests(new_requests, products).drop("stored_price")
        )
        is_valid = F.col("fault").isNull()
        price_updates = pricing.get_latest_requests(resolved.filter(is_valid)).select(
            "product_id",
            F.col("new_price").alias("list_price"),
            F.col("request_id").alias("last_request_id"),
            F.col("requests").alias("valid_requests"),
        )
        return [
            append(VALID_PRICE_REQUESTS, resolved.filter(is_valid).drop("fault")),
            append(
                INVALID_PRICE_REQUESTS,
                resolved.filter(~is_valid).drop("resolved_product_id"),
            ),
            live_table.change(price_updates),
        ]

    return sink.start("prices", requests, store, build_writes, every, [live_table])


def read_live_products(store: Store) -> DataFrame:
    """Read the products from `apply_price_updates`, with last_request_id and valid_requests."""
    return _live_products_table().read(store)


def onboard_customer_stream(
    requests: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Onboard each batch of sign-up requests into the store's persons and accounts.

    An email address is assigned to the first valid request that arrives with it. New rows are
    timestamped with `run_time`, which defaults to the batch's processing time.
    """

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        return mutations.onboarding_writes(store, batch_df, run_time or datetime.now())

    return sink.start("onboarding", requests, store, build_writes, every)


def maintain_territory_sales(
    orders: DataFrame,
    accounts: DataFrame,
    lookups: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly sales per territory, updating past months when late orders arrive."""

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        enriched_orders = with_customer_territory(batch_df, accounts, lookups)
        return monthly_total_writes(
            store, TERRITORY_SALES, enriched_orders, ["territory_name"]
        )

    sales = orders.select("order_date", "customer_id", "total_due")
    return sink.start("territory_sales", sales, store, build_writes, every)


def read_territory_sales(store: Store) -> DataFrame:
    """Read monthly sales per territory and add the average order value."""
    return store.read(TERRITORY_SALES).withColumn(
        "avg_order_value", average(F.col("total_revenue"), F.col("total_orders"))
    )


def _standby_table(table: TrackedTable) -> KeyedTable:
    # Wrap last_seq in a struct so a snapshot row's null seq sorts lowest instead of being skipped.
    columns = (*table.columns, "is_removed", "last_seq")
    latest_record = F.max_by(F.struct(*columns), F.struct("last_seq"))
    agg_exprs = [latest_record[column].alias(column) for column in columns]
    return KeyedTable(f"standby_{table.name}", table.key, agg_exprs)


def _live_products_table() -> KeyedTable:
    agg_exprs = [
        *(
            F.max(column).alias(column)
            for column in PRODUCTS.columns
            if column != "list_price"
        ),
        F.max_by("list_price", F.struct("last_request_id")).alias("list_price"),
        F.max("last_request_id").alias("last_request_id"),
        F.sum("valid_requests").alias("valid_requests"),
    ]
    return KeyedTable("live_products", PRODUCTS.key, agg_exprs)
