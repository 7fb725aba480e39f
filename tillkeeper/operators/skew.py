"""Skew-aware join and aggregation for data where a few hot keys hold a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which rules out the common case of joining to an aggregate. Salting works with any query plan.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SALTS_PER_PARTITION = 8


def skew_aware_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `other`. Supports inner, left, semi and anti joins.

    If either side is within Spark's broadcast threshold, the large side is not shuffled. Otherwise
    hot keys in `df` are detected by sampling and salted across tasks, and the matching rows of
    `other` are replicated for each salt. Sampling affects only partitioning, never the result.

    To avoid computing `df` twice, pass `keys_like`: a cheaper DataFrame containing all its keys.

    Spark sizes join tasks by compressed input, regardless of memory use. If tasks need much more
    memory than that, pass `rows_per_task`: a shuffle join then uses enough partitions to limit each
    to roughly that many rows of `df`, and AQE does not coalesce them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_source = df if keys_like is None else keys_like
    if _fits_broadcast(other):
        return df.join(other, keys, how)
    if _fits_broadcast(key_source) or _has_small_input(key_source):
        # Spark cannot broadcast the preserved side of a join, but it can broadcast its keys.
        if how != "inner" and not _has_small_input(other):
            other = other.join(key_source.select(keys), keys, "left_semi")
        return df.join(other, keys, how)

    num_partitions = _partition_count(key_source, rows_per_task)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if rows_per_task:
            left, right = (
                side.repartition(num_partitions, *join_keys) for side in (left, right)
            )
        return left.join(right, join_keys, how)

    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    hot_key_salts = _estimate_hot_key_salts(key_source, key_hash, num_partitions)
    if not hot_key_salts:
        return shuffle_join(df, other, keys)

    salt_counts = F.map_from_arrays(
        F.lit(list(hot_key_salts)), F.lit(list(hot_key_salts.values()))
    )
    num_salts = F.when(
        key_hash.isin(list(hot_key_salts)), salt_counts[key_hash]
    ).otherwise(1)
    # Hashing the partition id spreads duplicate rows. Unlike a random salt, it is stable on retry.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    salted = df.withColumn("_salt", F.when(num_salts > 1, salt).otherwise(0))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffle_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def skew_aware_aggregate(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    keys_like: DataFrame,
    rows_per_task: int,
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    part: str | None = None,
) -> DataFrame:
    """Compute `df.groupBy(*group_cols, key).agg(*aggregates)` with nearly as many groups as rows.

    `keys_like` is the source table of `key`. Unless it is within the broadcast threshold, the
    aggregation uses one task per `rows_per_task` of its rows. An explicit repartition shuffles rows
    before partial aggregation, so hot keys use Spark's default plan, which combines them map-side.

    If a row belongs to several groups, use `expand` to replicate it. It runs after the repartition,
    so each row is shuffled once. It must operate row by row and leave `key` unchanged.

    Aggregating hot keys separately computes `df` twice. Callers that can merge partial aggregates
    can avoid this by naming a `part` column: hot keys are then salted in the same shuffle, and the
    column holds the salt of each partial aggregate. It is null for unsalted groups.
    """
    keys = [key]
    if part:
        df, keys = df.withColumn(part, F.lit(None).cast("int")), [key, part]

    def aggregate(input_df: DataFrame) -> DataFrame:
        return expand(input_df).groupBy(*group_cols, *keys).agg(*aggregates)

    if _fits_broadcast(keys_like) or _has_small_input(keys_like):
        return aggregate(df)

    num_partitions = _partition_count(keys_like, rows_per_task)
    key_hash = F.xxhash64(key)
    hot_key_salts = _estimate_hot_key_salts(keys_like, key_hash, num_partitions)
    if not hot_key_salts:
        return aggregate(df.repartition(num_partitions, key))

    is_hot = key_hash.isin(list(hot_key_salts))
    if part:
        num_salts = F.map_from_arrays(
            F.lit(list(hot_key_salts)), F.lit(list(hot_key_salts.values()))
        )[key_hash]
        salt = F.when(
            is_hot, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
        )
        return aggregate(df.withColumn(part, salt).repartition(num_partitions, *keys))

    non_skewed = df.filter(~is_hot).repartition(num_partitions, key)
    return aggregate(non_skewed).unionByName(aggregate(df.filter(is_hot)))


def _partition_count(df: DataFrame, rows_per_task: int | None) -> int:
    """Return the session's shuffle partition count, increased if needed to meet `rows_per_task`."""
    default_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(default_count, math.ceil(df.count() / rows_per_task))
        if rows_per_task
        else default_count
    )


def _has_small_input(df: DataFrame) -> bool:
    """Check whether the combined size of the sources of `df` is within the broadcast threshold."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    return size_bytes <= _broadcast_limit(df)


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, using the same test as the optimizer."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_hot_key_salts(
    df: DataFrame, key_hash: Column, num_partitions: int
) -> dict[int, int]:
    """Estimate salt counts, by key hash, for keys that would fill at least half a partition.

    At most two keys per partition can be that large, which bounds the rows collected to the driver.
    """
    counts = dict(
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return {
        key: math.ceil(SALTS_PER_PARTITION * num_partitions * count / total)
        for key, count in counts.items()
        if count >= max(MIN_SAMPLED_ROWS, total / num_partitions / 2)
    }
