"""Count rows in stored tables using Parquet footer metadata."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Count pushdown requires Spark's V2 Parquet reader, which can only be enabled at session level.
_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def reopen_for_count_pushdown(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Reopen a store's unfiltered tables so that counts read only each file's footer.

    Uses a separate session to leave the caller's configuration unchanged.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)

    def reopen_table(df: DataFrame) -> DataFrame:
        directories = {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
        return session.read.schema(df.schema).parquet(*directories)

    return {name: reopen_table(df) for name, df in tables.items()}
