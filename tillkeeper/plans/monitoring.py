"""Health monitoring reports based on the query log and the file inventory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.jobs.layouts import COVERING_LAYOUTS
from tillkeeper.operators import advisor, storage, workload
from tillkeeper.plans import defaults
from tillkeeper.sources.tables import read_sales_tables, read_table, read_tables

log = logging.getLogger(__name__)

COVERING_LAYOUT_NAMES = tuple(layout.name for layout in COVERING_LAYOUTS)


def long_running_queries(
    spark: SparkSession,
    data_dir: str,
    threshold_seconds: float = workload.LONG_QUERY_SECONDS,
    exclude_session: int | None = None,
) -> DataFrame:
    """Return user queries that ran longer than the threshold, with their statement and plan."""
    query_log = read_table(spark, data_dir, "query_log")
    return workload.long_running_queries(query_log, threshold_seconds, exclude_session)


def slow_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged batches by fingerprint (SQL text without literals), most expensive first."""
    return workload.summarize_query_fingerprints(
        read_table(spark, data_dir, "query_log")
    )


def peak_query_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak user query concurrency per hour, to help choose maintenance windows."""
    return workload.peak_concurrency(read_table(spark, data_dir, "query_log"))


def quietest_upkeep_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by ascending load, to help schedule weekly maintenance."""
    return workload.rank_hours_by_load(peak_query_concurrency(spark, data_dir))


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each blocked query to its head blocker and flag deadlocks."""
    return workload.resolve_blocking_chains(read_table(spark, data_dir, "query_log"))


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries that caused the most blocking, directly or transitively."""
    return workload.head_blockers(read_table(spark, data_dir, "query_log"))


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and used space of each file in the inventory, preceded by a total row."""
    return storage.summarize_file_usage(read_table(spark, data_dir, "layout_files"))


def table_storage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, file count and on-disk size in MB of each sales table."""
    return storage.compute_table_sizes(read_sales_tables(spark, data_dir))


def layout_fragmentation(
    spark: SparkSession,
    data_dir: str,
    threshold: float = storage.REORGANIZE_ABOVE_PCT,
    min_files: int = storage.MIN_FILES,
) -> DataFrame:
    """Find sorted layouts with overlapping file key ranges and recommend rebuild or reorganize."""
    files = read_table(spark, data_dir, "layout_files")
    return storage.find_fragmented_layouts(files, threshold, min_files)


def layout_usage(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = COVERING_LAYOUT_NAMES,
    database: str = defaults.DATABASE,
) -> DataFrame:
    """Count seeks, scans, lookups and updates on the covering layouts."""
    files, query_log = read_tables(spark, data_dir, "layout_files", "query_log")
    return storage.layout_usage(files, query_log, database, names)


def unused_layouts(
    spark: SparkSession, data_dir: str, database: str = defaults.DATABASE
) -> DataFrame:
    """Find secondary layouts that add storage and write overhead but are never read."""
    files, query_log = read_tables(spark, data_dir, "layout_files", "query_log")
    return storage.unused_layouts(files, query_log, database)


def redundant_layouts(
    spark: SparkSession, data_dir: str, database: str = defaults.DATABASE
) -> DataFrame:
    """Find secondary layouts covered by another layout, with their storage and write overhead."""
    tables = read_tables(
        spark, data_dir, "layout_definitions", "layout_files", "query_log"
    )
    return storage.find_redundant_layouts(*tables, database)


def recommend_layouts(
    spark: SparkSession, data_dir: str, database: str = defaults.DATABASE
) -> DataFrame:
    """Recommend covering layouts (sort keys and included columns) for queries that scan tables."""
    query_log, files = read_tables(spark, data_dir, "query_log", "layout_files")
    return advisor.recommend_layouts(query_log, files, database)


def performance_dashboard(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Build a health report of long-running queries, database size and fragmented layouts.

    The run timestamp is logged and stored in the metadata of the metric_value column.
    """
    run_timestamp = f"{run_time or datetime.now():%Y-%m-%d %H:%M:%S}"
    log.info("performance dashboard, run at %s", run_timestamp)
    report = storage.build_health_report(
        *read_tables(spark, data_dir, "query_log", "layout_files")
    )
    return report.withMetadata("metric_value", {"run_time": run_timestamp})
