"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillkeeper.sources.schemas import INPUT_SCHEMAS, SALES_TABLES, table_path
from tillkeeper.sources.store import Store

MAX_BYTES_PER_BATCH = 64 * 2**30

# Columns that may be missing from the source. Readers omit them instead of filling them with
# nulls, because defaults apply to missing columns but not to null values.
OPTIONAL_COLUMNS = {"customer_requests": ("country_region",)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    `data_dir` may also be a store or a backup, so reports can run on job output.
    """
    if name in (store := Store(spark, data_dir)):
        return store.read(name)
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in OPTIONAL_COLUMNS and df.inputFiles():
        file_columns = spark.read.parquet(table_path(data_dir, name)).columns
        df = df.drop(
            *(column for column in OPTIONAL_COLUMNS[name] if column not in file_columns)
        )
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all sales database tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in SALES_TABLES}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # A stream's path must be a directory or a glob. A single-name glob also matches a single file.
    path_glob = table_path(data_dir, "{" + name + "}")
    stream = (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        # By default Spark ignores files a week older than the newest, but late files must be read.
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )
    if name in OPTIONAL_COLUMNS:
        return stream.select(read_table(spark, data_dir, name).columns)
    return stream
