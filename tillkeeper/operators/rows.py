"""Small relational helpers shared by the other operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    # Count each table separately so counts can come from file footers. Empty tables yield null.
    counts = union_all(
        df.agg(F.count("*").alias("size")).withColumn("origin", F.lit(name))
        for name, df in tables.items()
    )
    source, row_count = F.col("origin"), F.col("size")
    return counts.agg(
        *(
            zero_if_null(F.sum(F.when(source == name, row_count))).alias(name)
            for name in tables
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame with the DDL `schema`, without needing Python on the executors."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.tvf.inline(parsed)


def split_into_batches(df: DataFrame, key: str, max_batches: int) -> list[DataFrame]:
    """Split `df` into up to `max_batches` similarly sized, ascending ranges of integer `key`."""
    if max_batches <= 1:
        return [df]
    probabilities = [i / max_batches for i in range(1, max_batches)]
    boundaries = sorted(
        {int(boundary) for boundary in df.approxQuantile(key, probabilities, 0.01)}
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(F.col(key) <= boundary))
        df = df.filter(F.col(key) > boundary)
    return [*batches, df]


def filter_to_id_range(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is between the minimum and maximum `key` in `reference_df`.

    Applying this before a join with `reference_df` does not change the result. Because ids increase
    over time, it lets the scan skip files and row groups from other periods.
    """
    min_id, max_id = reference_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_id, max_id))


def exclude_existing_rows(
    df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose `keys` are not in `history`. The first key must be an increasing id.

    The history is pre-filtered to the keys in `df`, so a small batch never shuffles it.
    """
    keys = list(keys)
    candidate_keys = filter_to_id_range(history, df, keys[0]).select(keys)
    existing_keys = candidate_keys.join(df.select(keys), keys, "left_semi")
    return df.join(existing_keys, keys, "left_anti").select(df.columns)
