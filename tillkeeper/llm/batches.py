"""Apply vectorized functions to a DataFrame's text column in small Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**19
CHUNK_ROWS = 4096
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` byte size and row count. An oversized text gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_bytes, "right"
            )
            n_rows = int(np.clip(stop - start, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def batch_builder(schema: str | StructType) -> Callable[..., pa.RecordBatch]:
    """Return an executor-side function that builds a `schema` batch from column arrays or lists."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(*columns) -> pa.RecordBatch:
        arrays = [
            column if isinstance(column, pa.Array) else pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` over full texts in small batches, releasing unused memory after each task.

    Spark's default 64 MB batches are held in several off-heap copies, so the limit is set to
    `BATCH_BYTES` unless the session already has one. It stays set because plans run lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_fn(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    keep: Sequence[str],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the `keep` columns and then the `added_ddl` columns for each row, without a shuffle.

    `compute_columns` receives a chunk with the passthrough columns and `text`, and returns the
    added columns. These replace passthrough columns of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    source = df.select(
        *(name for name in passthrough_cols if name != "text"), valid_text()
    )
    schema = StructType(
        [*(source.schema[name] for name in passthrough_cols), *added_schema]
    ).toNullable()
    build_batch = batch_builder(schema)

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, max_bytes, max_rows):
            yield build_batch(
                *(chunk[name] for name in passthrough_cols), *compute_columns(chunk)
            )

    return map_batches(source, annotate_batches, schema)
