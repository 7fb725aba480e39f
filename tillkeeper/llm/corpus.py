"""Corpus table schemas and helpers for selecting training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.sources.schemas import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MAX_CLASSES = 1000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`.

    Evaluates to false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_col: str, value_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (label, value) rows, approximately balanced by label.

    Sampling uses the hash of `value_col`, so the result is independent of partitioning and
    duplicates count once. Rows with a null label or value are excluded.
    """
    df = df.select(label_col, value_col).filter(F.col(label_col).isNotNull())
    counts = dict(
        df.groupBy(label_col).count().orderBy("count", label_col).take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not counts:
        return df.limit(0)

    # Allocate the rarest labels first so their unused quota goes to the remaining labels.
    fractions, remaining = [], max_rows
    for i, count in enumerate(counts.values()):
        quota = min(count, remaining / (len(counts) - i))
        fractions.append(quota / count)
        remaining -= quota
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[
        F.col(label_col)
    ]
    scaled_hash = F.pmod(F.xxhash64(value_col), F.lit(2**52)) / 2**52
    sampled_df = df.filter(
        F.col(value_col).isNotNull() & (scaled_hash < fraction)
    ).distinct()
    return sampled_df.orderBy(F.hash(value_col), label_col, value_col).limit(max_rows)
