"""Integrity checks and jobs that build and maintain the covering layouts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.jobs import layouts, runs, weekly
from tillkeeper.operators import integrity, storage
from tillkeeper.operators.changes import filter_by_tables
from tillkeeper.operators.rows import split_into_batches, row_counts, union_all
from tillkeeper.operators.sales import search_products
from tillkeeper.plans import defaults
from tillkeeper.session import run_in_parallel
from tillkeeper.sources.database import Database
from tillkeeper.sources.schemas import PRODUCTS
from tillkeeper.sources.scratch import create_scratch_folder
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_sales_tables, read_table, read_tables

# Control total column for each table, summed to verify that its layouts are complete.
CONTROL_AMOUNTS = {"order_headers": "total_due", "products": "list_price"}


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, missing required values and orphaned foreign keys in sales tables."""
    return integrity.find_violations(read_sales_tables(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored totals are inconsistent with their line items or each other."""
    orders, order_lines = read_tables(spark, data_dir, "order_headers", "order_details")
    return integrity.order_total_problems(orders, order_lines)


def plan_layout_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List layouts in the file inventory to rebuild or reorganize, with their rewrite cost."""
    return storage.build_maintenance_plan(read_table(spark, data_dir, "layout_files"))


def build_covering_layouts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and validate the sorted projections that the optimized reports read.

    The build runs twice, so times_built also verifies that completed layouts are not rebuilt.
    """
    tables = read_sales_tables(spark, data_dir)
    location = store or create_scratch_folder(spark)
    for _ in range(2):
        target = Store(spark, location)
        layouts.build_missing_layouts(target, tables)

    def get_layout_stats(layout: layouts.Layout) -> DataFrame:
        return layouts.inspect_layout(target, layout, CONTROL_AMOUNTS[layout.table])

    return union_all(run_in_parallel(spark, get_layout_stats, layouts.COVERING_LAYOUTS))


def extend_order_layouts(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Append new orders to the covering layouts and return the appended row count per layout."""
    target = Store(spark, store)
    orders = read_table(spark, data_dir, "order_headers")
    appended_by_layout = {
        layout.name: layouts.append_new_rows(target, layout, orders)
        for layout in layouts.COVERING_LAYOUTS
        if layout.table == "order_headers"
    }
    return row_counts(**appended_by_layout)


def refresh_product_layout(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    batches: int = 3,
    prefix: str = defaults.PRODUCT_PREFIX,
    min_price: Decimal = defaults.PRICE_FLOOR,
) -> DataFrame:
    """Merge product changes into the name-and-price layout, then search it by name prefix."""
    target = Store(spark, store)
    layout = layouts.PRODUCTS_BY_NAME
    products, feed = read_tables(spark, data_dir, PRODUCTS.name, "change_feed")
    layouts.build_missing_layouts(target, {PRODUCTS.name: products}, [layout])
    for batch in split_into_batches(filter_by_tables(feed, PRODUCTS), "seq", batches):
        layouts.merge_changes(target, layout, batch, PRODUCTS)
    return search_products(target.read(layout.name), prefix, min_price)


def run_weekly_maintenance(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    backups: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Check integrity, compact the store's existing covering layouts, and take a full backup."""
    target = Store(spark, store)
    return weekly.run_weekly_maintenance(
        target,
        Database(spark, data_dir),
        [layout for layout in layouts.COVERING_LAYOUTS if layout.name in target],
        f"{backups or create_scratch_folder(spark)}/weekly_full",
        defaults.resolve_run_time(run_time).date(),
    )


def get_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and outcome of daily and weekly job steps in the `data_dir` store."""
    return runs.step_history(Store(spark, data_dir))
