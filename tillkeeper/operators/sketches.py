"""Bounded-size sketches for aggregations that would otherwise need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import month_label
from tillkeeper.operators.sales import with_sales_month
from tillkeeper.operators.workload import filter_user_queries

# 2**14 registers: about 8 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
BUCKETS_PER_BEST_SELLER = 32


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer ids for each month."""
    return (
        with_sales_month(orders)
        .groupBy("sales_year", "sales_month")
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into order counts and customer estimates by month, year and overall."""
    month = month_label("sales_year", "sales_month")
    year = F.format_string("%04d", "sales_year")
    periods = F.array(month, year, F.lit("all"))
    return (
        sketches.withColumn("sales_period", F.explode(periods))
        .groupBy("sales_period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def find_best_sellers(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products with at least `min_share` of all units sold, sorted by descending units.

    The first pass sums units into a fixed number of hash buckets. A heavy hitter must be in a
    bucket that meets the threshold, which at most one bucket in 32 can. The second pass aggregates
    only the products in those buckets (Fang et al., "Computing Iceberg Queries Efficiently").
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    sales = lines.filter(F.col("order_qty") > 0)
    bucket = F.pmod(
        F.xxhash64("product_id"), F.lit(math.ceil(BUCKETS_PER_BEST_SELLER / min_share))
    )
    top_buckets = dict(
        sales.groupBy(bucket.alias("bucket"))
        .agg(F.sum("order_qty").alias("units"))
        .rollup("bucket")
        .agg(F.sum("units").alias("units"))
        .orderBy(F.desc("units"))
        .take(math.ceil(1 / min_share) + 1)
    )
    total = top_buckets.pop(None, 0)
    candidate_buckets = [
        bucket_id
        for bucket_id, units in top_buckets.items()
        if units / total >= min_share
    ]
    return (
        sales.filter(bucket.isin(candidate_buckets))
        .groupBy("product_id")
        .agg(F.sum("order_qty").alias("approx_units"))
        .withColumn("total_units", F.lit(total).cast("long"))
        .filter(F.try_divide("approx_units", "total_units") >= min_share)
        .orderBy(F.desc("approx_units"), "product_id")
    )


def estimate_run_time_percentiles(query_log: DataFrame) -> DataFrame:
    """Estimate median and tail run times of user queries, per day and command type."""
    estimates = F.percentile_approx(
        "elapsed_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        filter_user_queries(query_log)
        .withColumn("query_date", F.col("start_time").cast("date"))
        .select("query_id", "query_date", "command_type", "elapsed_ms")
        .distinct()
        .groupBy("query_date", "command_type")
        .agg(
            F.count("*").alias("query_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
