"""Audit logs, alerts and history tables derived from the change feed or a store's change log."""

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.jobs.auditing import AUDIT_LOG, write_alerts, write_audit_log
from tillkeeper.operators import audit, replay
from tillkeeper.sources.database import Database
from tillkeeper.sources.schemas import CUSTOMERS, PRODUCTS
from tillkeeper.sources.store import Store, replace
from tillkeeper.sources.tables import read_table, read_tables


def audit_customer_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Append an audit row for each unaudited customer change and return all customer audit rows."""
    change_feed = read_table(spark, data_dir, "change_feed")
    return write_audit_log(
        Store(spark, store), change_feed, CUSTOMERS, start_over=start_over
    )


def audit_product_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Append an audit row for each unaudited product change and return all product audit rows."""
    change_feed = read_table(spark, data_dir, "change_feed")
    return write_audit_log(
        Store(spark, store), change_feed, PRODUCTS, start_over=start_over
    )


def alert_outbox(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one alert per statement for deletions, ownership changes and large price changes."""
    return write_alerts(Store(spark, store), read_table(spark, data_dir, "change_feed"))


def recent_audit(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest `count` audit rows from a store or the change feed, newest first."""
    database = Database(spark, data_dir)
    if database.is_live:
        return audit.get_latest_entries(database.store.read(AUDIT_LOG), count)
    return audit.get_recent_audit_rows(database.log(), count)


def audit_trail(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the full audit log of the store at `data_dir` by origin, ranking the latest rows."""
    ranked = audit.with_recent_rank(Store(spark, data_dir).read(AUDIT_LOG), count)
    origin_columns = ["origin", "source_no"]
    return ranked.select(
        *origin_columns, *ranked.drop(*origin_columns, "description").columns
    )


def classify_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement as insert, update or delete, with row counts and assigned columns."""
    return audit.classify_statements(Database(spark, data_dir).log())


def price_alert_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual price changes that triggered alerts, with each product's units sold."""
    change_feed = Database(spark, data_dir).log()
    order_details = read_table(spark, data_dir, "order_details")
    return audit.find_large_price_changes(change_feed, order_details)


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level customer updates, distinguishing assigned values from changed values."""
    return audit.get_customer_column_changes(Database(spark, data_dir).log())


def audit_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize change counts by day, user and table."""
    return audit.summarize_activity_by_user(Database(spark, data_dir).log())


def product_price_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and publish the SCD Type 2 history of each product's list price."""
    history = replay.price_history(
        *read_tables(spark, data_dir, "products", "change_feed")
    )
    return Store(spark, store).publish(replace("price_history", history))[
        "price_history"
    ]
