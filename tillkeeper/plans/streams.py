"""Structured Streaming jobs.

Without `every`, a stream processes the files that have arrived since its last run on the same
`store`, stops, and returns its output table. With `every` set to a trigger interval, such as
'1 minute', it runs until stopped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.functions.text import match_key
from tillkeeper.jobs.auditing import ALERT_OUTBOX, AUDIT_LOG, read_feed_rows
from tillkeeper.jobs.mutations import ONBOARDED
from tillkeeper.operators.replay import union_records
from tillkeeper.sources.schemas import TRACKED_TABLES
from tillkeeper.sources.store import Store
from tillkeeper.sources.tables import read_table, read_tables, stream_table
from tillkeeper.streaming import tables, watches


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Audit customer and product changes as they arrive."""
    target = Store(spark, store)
    feed = stream_table(spark, data_dir, "change_feed")
    watches.audit_changes(feed, target, every).awaitTermination()
    return read_feed_rows(target, AUDIT_LOG)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise deletion, security and price alerts as changes arrive, once per statement."""
    target = Store(spark, store)
    feed = stream_table(spark, data_dir, "change_feed")
    watches.raise_alerts(feed, target, every).awaitTermination()
    return read_feed_rows(target, ALERT_OUTBOX).drop("body")


def stream_refused_access(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag unauthorized table accesses in the query log stream."""
    target = Store(spark, store)
    query_log = stream_table(spark, data_dir, "query_log")
    principals, lookups = read_tables(spark, data_dir, "db_principals", "lookups")
    watches.flag_denied_accesses(
        query_log, principals, lookups, target, every
    ).awaitTermination()
    return target.read(watches.DENIED_ACCESSES)


def stream_long_running_queries(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count long-running queries in the query log stream by hour and command type."""
    target = Store(spark, store)
    query_log = stream_table(spark, data_dir, "query_log")
    watches.count_long_queries(query_log, target, every).awaitTermination()
    return target.read(watches.HOURLY_LOAD)


def stream_standby_replica(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replicate customer and product changes from the change feed to the standby tables."""
    target = Store(spark, store)
    feed = stream_table(spark, data_dir, "change_feed")
    snapshots = {
        table: read_table(spark, data_dir, table.name) for table in TRACKED_TABLES
    }
    tables.replicate_to_standby(feed, snapshots, target, every).awaitTermination()
    replicas = {table: tables.read_standby(target, table) for table in TRACKED_TABLES}
    return union_records(replicas, trail=["last_seq"])


def stream_price_updates(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the latest valid price request for each product as requests arrive."""
    target = Store(spark, store)
    requests = stream_table(spark, data_dir, "price_requests")
    products = read_table(spark, data_dir, "products")
    tables.apply_price_updates(requests, products, target, every).awaitTermination()
    return tables.read_live_products(target).select(
        "product_id", "product_name", "list_price", "last_request_id", "valid_requests"
    )


def stream_customer_onboarding(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Create customers from sign-up requests as they arrive, deduplicating by email."""
    target = Store(spark, store, data_dir)
    requests = stream_table(spark, data_dir, "customer_requests")
    tables.onboard_customer_stream(requests, target, run_time, every).awaitTermination()
    return target.read(ONBOARDED).select(
        match_key("email_address").alias("email_key"), "request_id", "customer_id"
    )


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly sales per territory, including late-arriving orders."""
    target = Store(spark, store)
    orders = stream_table(spark, data_dir, "order_headers")
    accounts, lookups = read_tables(spark, data_dir, "customer_accounts", "lookups")
    tables.maintain_territory_sales(
        orders, accounts, lookups, target, every
    ).awaitTermination()
    return tables.read_territory_sales(target)
