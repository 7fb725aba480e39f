"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred kept failure_bits n_words n_lines fingerprint component_id leaks contaminated "
    "predicted toxic licenses digest token_ids region word row hash turns payload"
).split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame of at most two partitions from tuples, without using Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vo el"
) -> str:
    """Generate `n_words` words, each made of one to four random syllables."""
    rng = random.Random(seed)
    words = (
        rng.choices(syllables.split(), k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, duplicates, and null or extreme IDs."""
    return [
        (-(2**63), None),
        (-1, ""),
        (0, " \t\r\n\x0b\x0c"),
        (None, "No id İ ß 𝄞  \x00 here"),
        *[(2**63 - 1, "the same row twice")] * 2,
        (7, random_text(7, 120_000)),
    ]
