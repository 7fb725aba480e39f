"""Workload monitoring over the query log. Rows sharing a query_id are duplicates and count once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkeeper.functions.dates import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    epoch_ms,
    from_epoch_hours,
    hour_start,
)
from tillkeeper.functions.text import normalize_query, extract_statement
from tillkeeper.operators.graphs import resolve_chain_roots
from tillkeeper.operators.skew import skew_aware_join

LONG_QUERY_SECONDS = 30
DASHBOARD_SECONDS = 10


def filter_user_queries(query_log: DataFrame) -> DataFrame:
    """Exclude system processes from the query log."""
    return query_log.filter("is_user_process")


def ran_longer_than(seconds: float) -> Column:
    """Return a predicate matching queries whose elapsed time strictly exceeds `seconds`."""
    return F.col("elapsed_ms") > seconds * 1000


def filter_slow_queries(query_log: DataFrame, threshold_seconds: float) -> DataFrame:
    """Return log rows for user queries that have SQL text and strictly exceed the threshold."""
    return filter_user_queries(query_log).filter(
        ran_longer_than(threshold_seconds) & F.col("sql_text").isNotNull()
    )


def extract_running_statement() -> Column:
    """Extract the executed statement from a logged query's SQL batch."""
    return extract_statement(
        F.col("sql_text"), F.col("start_offset"), F.col("end_offset")
    )


def long_running_queries(
    query_log: DataFrame,
    threshold_seconds: float = LONG_QUERY_SECONDS,
    exclude_session: int | None = None,
) -> DataFrame:
    """Return user queries that have SQL text and ran longer than the threshold, slowest first."""
    return (
        filter_slow_queries(query_log, threshold_seconds)
        .filter(~F.col("session_id").eqNullSafe(exclude_session))
        .select(
            "query_id",
            "session_id",
            "query_status",
            "command_type",
            (F.col("cpu_ms") / 1000).alias("cpu_seconds"),
            (F.col("elapsed_ms") / 1000).alias("elapsed_seconds"),
            "logical_reads",
            "page_writes",
            "database_name",
            "login_name",
            "host_name",
            extract_running_statement().alias("query_text"),
            "query_plan",
        )
        .dropDuplicates(["query_id"])
        .orderBy(F.desc("elapsed_seconds"), "query_id")
    )


def summarize_query_fingerprints(
    query_log: DataFrame, threshold_seconds: float = LONG_QUERY_SECONDS
) -> DataFrame:
    """Aggregate user query costs by fingerprint, highest total elapsed time first.

    SQL batches that differ only in their literals share a fingerprint.
    """
    return (
        filter_user_queries(query_log)
        .filter(F.col("sql_text").isNotNull())
        .withColumn("shape", normalize_query("sql_text"))
        .select("query_id", "shape", "elapsed_ms", "cpu_ms", "logical_reads")
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(ran_longer_than(threshold_seconds)).alias("slow_executions"),
            F.sum("elapsed_ms").alias("total_elapsed_ms"),
            F.sum("cpu_ms").alias("total_cpu_ms"),
            F.sum("logical_reads").alias("total_logical_reads"),
            *_slowest_query_aggregates("query_id", "elapsed_ms"),
        )
        .orderBy(F.desc("total_elapsed_ms"), "slowest_query_id")
    )


def aggregate_hourly_load(
    queries: DataFrame, previous_load: DataFrame | None = None
) -> DataFrame:
    """Aggregate query counts, slow query counts and timings by hour and command type.

    `queries` must already be deduplicated. If given, `previous_load` is merged into the result.
    """
    counters = {
        "query_count": F.lit(1),
        "over_10_seconds": ran_longer_than(10),
        "over_30_seconds": ran_longer_than(30),
        "total_cpu_ms": F.col("cpu_ms"),
    }
    load = queries.select(
        hour_start(F.col("start_time")).alias("hour_start"),
        "command_type",
        *(value.cast("long").alias(name) for name, value in counters.items()),
        F.col("elapsed_ms").alias("max_elapsed_ms"),
        F.col("query_id").alias("slowest_query_id"),
    )
    return (
        (load if previous_load is None else load.unionByName(previous_load))
        .groupBy("hour_start", "command_type")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            *_slowest_query_aggregates("slowest_query_id", "max_elapsed_ms"),
        )
    )


def peak_concurrency(query_log: DataFrame) -> DataFrame:
    """Return the user query count, peak concurrency and total run time for each clock hour.

    Uses a sweep line: each query emits a +1 and a -1 delta in every hour it spans. Deltas are
    summed per millisecond, then accumulated within each minute and across each hour, so no window
    partition exceeds 60,000 rows.
    """
    intervals = (
        filter_user_queries(query_log)
        .filter(F.col("elapsed_ms") > 0)
        .select("query_id", epoch_ms(F.col("start_time")).alias("start"), "elapsed_ms")
        .distinct()
        .withColumn("end", F.col("start") + F.col("elapsed_ms"))
    )
    hours = F.sequence(
        F.floor(F.col("start") / MS_PER_HOUR), F.floor((F.col("end") - 1) / MS_PER_HOUR)
    )
    hour_start_ms = F.col("hour") * MS_PER_HOUR
    start_offset_ms = F.greatest(F.col("start") - hour_start_ms, F.lit(0))
    end_offset_ms = F.least(F.col("end") - hour_start_ms, F.lit(MS_PER_HOUR))
    deltas = (
        intervals.withColumn("hour", F.explode(hours))
        .select(
            "hour",
            F.stack(
                F.lit(2), start_offset_ms, F.lit(1), end_offset_ms, F.lit(-1)
            ).alias("ms", "step"),
        )
        .groupBy("hour", "ms")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("starts"))
        .withColumn("minute", F.floor(F.col("ms") / MS_PER_MINUTE))
    )
    running_sum_in_minute = F.sum("net").over(
        Window.partitionBy("hour", "minute").orderBy("ms")
    )
    prior_minutes_sum = F.sum("net").over(
        Window.partitionBy("hour").orderBy("minute")
    ) - F.col("net")
    return (
        deltas.withColumn("level", running_sum_in_minute)
        .groupBy("hour", "minute")
        .agg(
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.max("level").alias("level"),
            F.sum(-F.col("net") * F.col("ms")).alias("busy_ms"),
        )
        .withColumn("level", prior_minutes_sum + F.col("level"))
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("running_queries"),
            F.max("level").alias("peak_concurrency"),
            F.sum("busy_ms").alias("busy_ms"),
        )
        .withColumn("hour", from_epoch_hours(F.col("hour")))
        .withColumnRenamed("hour", "hour_start")
    )


def rank_hours_by_load(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate `peak_concurrency` output into the 168 hours of the week, lowest load first."""
    load = hourly_stats.groupBy(
        (F.weekday("hour_start") * 24 + F.hour("hour_start")).alias("id")
    ).agg(
        F.sum("running_queries").alias("running_queries"),
        F.max("peak_concurrency").alias("peak_concurrency"),
        F.sum("busy_ms").alias("busy_ms"),
    )
    return (
        hourly_stats.sparkSession.range(7 * 24)
        .join(load, "id", "left")
        .fillna(0)
        .select(
            (F.floor(F.col("id") / 24) + 1).cast("int").alias("iso_weekday"),
            (F.col("id") % 24).cast("int").alias("hour_of_day"),
            *load.columns[1:],
        )
        .orderBy("busy_ms", "iso_weekday", "hour_of_day")
    )


def resolve_blocking_chains(query_log: DataFrame) -> DataFrame:
    """Resolve each blocked query to its head blocker, or flag it as deadlocked."""
    wait_edges = query_log.select(
        F.col("query_id").alias("node"), F.col("blocked_by").alias("target")
    )
    unblocked_queries = query_log.filter(F.col("blocked_by").isNull()).select(
        F.col("query_id").alias("end"), "login_name"
    )
    chains = resolve_chain_roots(wait_edges.dropna().distinct())
    return skew_aware_join(
        chains, unblocked_queries.dropDuplicates(["end"]), "end", "left"
    ).select(
        F.col("node").alias("query_id"),
        F.col("end").alias("head_query_id"),
        F.col("depth").cast("int"),
        F.col("login_name").alias("head_login"),
        F.col("end").isNull().alias("in_deadlock"),
    )


def head_blockers(query_log: DataFrame) -> DataFrame:
    """Rank head blockers by the total elapsed time of the queries they blocked."""
    blocked_queries = query_log.filter(F.col("blocked_by").isNotNull()).select(
        "query_id", "elapsed_ms"
    )
    return (
        resolve_blocking_chains(query_log)
        .filter(~F.col("in_deadlock"))
        .join(blocked_queries.distinct(), "query_id")
        .groupBy("head_query_id", "head_login")
        .agg(
            F.count("*").alias("blocked_queries"),
            F.max("depth").alias("longest_chain"),
            F.sum("elapsed_ms").alias("blocked_elapsed_ms"),
        )
        .orderBy(F.desc("blocked_elapsed_ms"), "head_query_id")
    )


def _slowest_query_aggregates(query_id_col: str, elapsed_ms_col: str) -> list[Column]:
    """Return aggregates for the slowest query's elapsed time and ID, breaking ties by lowest ID."""
    return [
        F.max(elapsed_ms_col).alias("max_elapsed_ms"),
        F.min_by(query_id_col, F.struct(-F.col(elapsed_ms_col), query_id_col)).alias(
            "slowest_query_id"
        ),
    ]
