"""Sketch-based approximate aggregations and machine learning models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.functions.dates import months_before
from tillkeeper.models import (
    forecast,
    inactivity,
    long_queries,
    segments,
    unusual_changes,
)
from tillkeeper.operators import sketches
from tillkeeper.plans import defaults
from tillkeeper.sources.store import Store, replace
from tillkeeper.sources.tables import read_table, read_tables


def approx_unique_customers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct customers per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_customer_sketches(
        read_table(spark, data_dir, "order_headers")
    )
    published = Store(spark, store).publish(
        replace("customer_sketches", monthly_sketches)
    )
    return sketches.estimate_customers_by_period(published["customer_sketches"])


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find products with a large share of units sold, without aggregating every product."""
    return sketches.find_best_sellers(
        read_table(spark, data_dir, "order_details"), min_share
    )


def approx_query_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and command, to help set long-query thresholds."""
    return sketches.estimate_run_time_percentiles(
        read_table(spark, data_dir, "query_log")
    )


def predict_customer_inactivity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    horizon_months: int = 12,
) -> DataFrame:
    """Predict each customer's probability of placing no orders within the horizon.

    The result includes the actual outcome. `as_of` defaults to `horizon_months` ago, the latest
    time for which the outcome is known.
    """
    as_of = as_of or months_before(datetime.now(), horizon_months)
    accounts, orders = read_tables(
        spark, data_dir, "customer_accounts", "order_headers"
    )
    return inactivity.predict_inactivity(accounts, orders, as_of, horizon_months)


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, first_month: date | None = None, months: int = 6
) -> DataFrame:
    """Forecast monthly revenue per territory from trend and seasonality, alongside actuals."""
    tables = read_tables(
        spark, data_dir, "order_headers", "customer_accounts", "lookups"
    )
    return forecast.forecast_revenue(*tables, first_month or date.today(), months)


def predict_long_running_queries(
    spark: SparkSession, data_dir: str, train_before: datetime | None = None
) -> DataFrame:
    """Predict each recent query's probability of running longer than 30 seconds.

    Uses only features available when the query started. Queries from `train_before` onward are
    scored; the cutoff defaults to one week ago.
    """
    train_before = train_before or datetime.now() - timedelta(weeks=1)
    return long_queries.predict_long_queries(
        read_table(spark, data_dir, "query_log"), train_before
    )


def segment_customers(
    spark: SparkSession, data_dir: str, count: int = 5, run_time: datetime | None = None
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    accounts, orders = read_tables(
        spark, data_dir, "customer_accounts", "order_headers"
    )
    return segments.segment_customers(
        accounts, orders, defaults.resolve_run_time(run_time).date(), count
    )


def detect_unusual_changes(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each login's daily change activity against its baseline and flag anomalies."""
    return unusual_changes.score_daily_anomalies(
        read_table(spark, data_dir, "change_feed"), threshold
    )
