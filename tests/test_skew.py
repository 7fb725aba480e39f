"""Tests that key skew does not affect join and window results or the maximum task size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import row_multiset, physical_plan, settings, collect_tuples
from tillkeeper.operators import ordered
from tillkeeper.operators.rows import split_into_batches, exclude_existing_rows
from tillkeeper.operators.skew import skew_aware_aggregate, skew_aware_join
from tillkeeper.sources.scratch import materialize

ROWS = 24_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 1001 END AS key",
        "nullif(pmod(hash(id), 50), 3) AS value",
    )


def max_partition_share(df, *columns):
    """Return the fraction of rows in the largest partition. Pass `columns` to avoid pruning them."""
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), *map(F.count, columns)
    )
    counts = [row[1] for row in sizes_df.collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, cluster_like, skewed, how):
    right_df = spark.range(1200).selectExpr(
        "CAST(nullif(id % 600, 5) AS INT) AS key", "id AS label"
    )
    joined_df = skew_aware_join(skewed, right_df, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(skewed.join(right_df, "key", how))


def test_skew_aware_join_balances_hot_keys_nulls_and_duplicates(
    spark, cluster_like, skewed
):
    duplicates_df = materialize(skewed.select("key").repartition(16))
    right_df = spark.range(1001).selectExpr("id AS key", "id AS label")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_share(duplicates_df.join(right_df, "key", "left"), "label")
            >= 0.5
        )
        assert (
            max_partition_share(
                skew_aware_join(duplicates_df, right_df, "key", "left"), "label"
            )
            < 0.25
        )


@pytest.mark.parametrize("key", ["id", "key"])
def test_skew_aware_join_limits_task_size_for_uniform_and_skewed_keys(
    spark, skewed, key
):
    right_df = spark.range(ROWS).selectExpr(f"id AS {key}", "id AS label")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_aware_join(skewed, right_df, key, "left", rows_per_task=1000)
        assert max_partition_share(joined_df, "label") * ROWS < 2000
        assert row_multiset(joined_df) == row_multiset(
            skewed.join(right_df, key, "left")
        )


@pytest.mark.parametrize("key", ["id", "key"])
def test_skew_aware_aggregate_matches_group_by_and_limits_task_size(spark, skewed, key):
    aggregates = F.sum("id").alias("total"), F.count_distinct(F.col("id") % 10).alias(
        "digits"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = skew_aware_aggregate(
            skewed, key, ["value"], aggregates, skewed, rows_per_task=1000
        )
        assert ("Union" in physical_plan(result_df)) == (key == "key")
        assert max_partition_share(result_df, "total", "digits") < 0.1
        assert row_multiset(result_df) == row_multiset(
            skewed.groupBy("value", key).agg(*aggregates)
        )


def test_small_batch_join_does_not_shuffle_large_table(spark, skewed):
    batch_df = spark.range(-2, 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = skew_aware_join(batch_df, skewed, "id", "left")
        assert "BroadcastHashJoin LeftSemi" in physical_plan(joined_df)
        assert row_multiset(joined_df) == row_multiset(
            batch_df.join(skewed, "id", "left")
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_standard_window(spark, cluster_like, skewed, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.lead(F.struct(value)).over(window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.max(value).over(preceding_window),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = ordered.with_window_measures(
            skewed,
            keys,
            ["id"],
            before=ordered.lag_row("value"),
            after=ordered.lead_row("value"),
            total=ordered.sum_before(value),
            peak=ordered.max_before(value),
        )
        assert row_multiset(result_df) == row_multiset(expected_df)
        assert max_partition_share(result_df, "peak") < 0.2


def test_ties_share_rank_across_partitions(cluster_like, skewed):
    scored_df = skewed.withColumn("score", F.greatest("value", F.lit(40)))
    expected_df = scored_df.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    )
    assert row_multiset(
        ordered.with_rank(scored_df, "rank", "score", "id", ["key"])
    ) == row_multiset(expected_df)


def test_row_numbers_are_consecutive_in_sort_order(cluster_like, skewed):
    numbered_df = ordered.with_row_number(
        skewed.repartition(5), "number", "id", after=2**40
    )
    assert sorted(collect_tuples(numbered_df, "id", "number")) == [
        (n, 2**40 + n + 1) for n in range(ROWS)
    ]


def test_batches_are_ascending_and_cover_all_rows(spark):
    batches = [
        collect_tuples(df)
        for df in split_into_batches(spark.range(2**60, 2**60 + 3000), "id", 3)
    ]
    assert len(batches) == 3
    assert sum(map(sorted, batches), []) == [(n,) for n in range(2**60, 2**60 + 3000)]


def test_exclude_existing_rows_drops_only_matching_keys(spark):
    result_df = exclude_existing_rows(
        spark.range(8, 14), spark.range(0, 100, 4), ["id"]
    )
    assert sorted(collect_tuples(result_df)) == [(9,), (10,), (11,), (13,)]
