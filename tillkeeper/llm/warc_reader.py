"""Read WARC files in parallel input splits with verified record boundaries.

A payload can contain a nested archive, so a task that starts mid-file cannot tell where the next
top-level record begins. Instead, it emits every candidate record with the offset of its successor.
A candidate is top-level if and only if it is reachable from the start of the file. Pointer jumping
resolves reachability in O(log n) iterations, first within each split and then across splits.
"""

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.llm.batches import batch_builder
from tillkeeper.llm.task_files import resolve_filesystem
from tillkeeper.llm.warc_format import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    WarcRecord,
    read_record,
)
from tillkeeper.sources.scratch import materialize

SPLIT_BYTES = 4 * 2**20
BYTES_PER_TASK = 128 * 2**20

# Maps output column names to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = ", ".join(
    ["path string", "offset long", *(f"{name} string" for name in _FIELD_COLUMNS)]
    + ["http_header string", "payload binary"]
)
_CANDIDATE_SCHEMA = (
    "path string, size long, stop long, offset long, successor long, jump long"
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return (path, size) for each file matching a path or glob."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", F.col("length").alias("size"))


def read_records(
    archives: DataFrame, piece_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all top-level records from the (path, size) files, uncompressed or gzipped per record.

    Each row has the record's path and offset, main WARC fields, HTTP header (if any) and
    `payload`. A corrupt or truncated file fails the job; with `strict=False`, the records before
    the corruption are returned. Duplicate file entries are read once. Empty files, rows with a
    null path or size, and empty input produce no rows. Extra columns are ignored.
    """
    files = (
        archives.select("path", "size")
        .filter("path IS NOT NULL AND size > 0")
        .distinct()
    )
    total_bytes, max_file_bytes = (
        value or 1 for value in files.agg(F.sum("size"), F.max("size")).first()
    )
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        min(parallelism, math.ceil(total_bytes / piece_bytes)),
    )

    split_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(piece_bytes))
    splits = files.withColumn("offset", F.explode(split_offsets)).withColumn(
        "stop", F.least(F.col("offset") + piece_bytes, "size")
    )
    candidates = materialize(
        _map_splits(
            splits.repartition(n_tasks), _find_candidate_records, _CANDIDATE_SCHEMA
        )
    )
    aligned_splits = _find_split_starts(
        candidates, longest_chain=math.ceil(max_file_bytes / piece_bytes)
    )
    return _map_splits(
        aligned_splits.repartition(n_tasks),
        lambda *split: _read_split_records(*split, strict=strict),
        _RECORD_SCHEMA,
    )


def _find_split_starts(candidates: DataFrame, longest_chain: int) -> DataFrame:
    """Find the first top-level record in each split by pointer jumping.

    `jump` is the offset where a candidate's chain exits its split. After k iterations, each jump
    spans 2^k splits and the first 2^k split starts of each file are marked as reached.
    """
    join_keys = ["path", "offset"]
    target_cols = "path", F.col("jump").alias("offset")
    roots = candidates.filter("offset = 0")
    jump_targets = candidates.join(
        candidates.select(*target_cols).distinct(), join_keys, "left_semi"
    )
    nodes = roots.unionByName(jump_targets).withColumn(
        "is_reached", F.col("offset") == 0
    )
    for _ in range((longest_chain - 1).bit_length()):
        reached_targets = nodes.filter("is_reached").select(
            *target_cols, F.lit(True).alias("is_hit")
        )
        next_jumps = nodes.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        nodes = materialize(
            nodes.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .withColumn("is_reached", F.coalesce("is_hit", "is_reached"))
            .withColumn("jump", F.col("further"))
            .drop("is_hit", "further")
        )
    return nodes.filter("is_reached")


def _map_splits(splits: DataFrame, read_split, schema: str) -> DataFrame:
    """Apply `read_split(path, size, offset, stop)` to each split and return the combined rows."""
    build_batch = batch_builder(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                if rows := read_split(*split.values()):
                    yield build_batch(*zip(*rows))

    return splits.select("path", "size", "offset", "stop").mapInArrow(
        read_partition, schema
    )


def _find_candidate_records(path: str, size: int, start: int, stop: int) -> list[tuple]:
    """Return a candidate row for each offset in the split that parses as a WARC record."""
    with _open_archive(path) as (stream, compressed):
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        stream.seek(start)
        matches = re.finditer(
            re.escape(magic), stream.read(stop - start + len(magic) - 1)
        )
        edges = [
            (offset, record.successor)
            for offset in (start + match.start() for match in matches)
            if (
                record := read_record(
                    stream, offset, size, compressed, with_block=False
                )
            )
        ]
    if start == 0 and 0 not in dict(edges):
        # Emit a placeholder so a file that is corrupt at offset 0 is still read and reported.
        edges = [(0, size)]
    if not edges:
        return []
    offsets, successors = np.array(edges).T
    next_idx = np.searchsorted(offsets, successors).clip(max=len(edges) - 1)
    tail_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(edges))
    )
    for _ in range(len(edges).bit_length()):
        tail_idx = tail_idx[tail_idx]
    return [
        (path, size, stop, *edge, jump)
        for edge, jump in zip(edges, successors[tail_idx].tolist())
    ]


def _read_split_records(
    path: str, size: int, offset: int, stop: int, strict: bool
) -> list[tuple]:
    """Read records from a verified boundary to the end of the split, and validate the next one."""
    rows = []
    with _open_archive(path) as (stream, compressed):
        while offset < size:
            record = read_record(
                stream, offset, size, compressed, with_block=offset < stop
            )
            if record is None and strict:
                raise ValueError(f"{path} has no whole WARC record at byte {offset}")
            if record is None or offset >= stop:
                break
            fields = map(record.fields.get, _FIELD_COLUMNS.values())
            rows.append((path, offset, *fields, *_split_header_and_payload(record)))
            offset = record.successor
    return rows


def _split_header_and_payload(record: WarcRecord) -> tuple[str | None, bytes]:
    if not record.fields.get("content-type", "").startswith("application/http"):
        return None, record.block
    header, _, payload = record.block.partition(BLANK_LINE)
    return header.decode("latin-1"), payload


@contextmanager
def _open_archive(path: str) -> Iterator[tuple[BinaryIO, bool]]:
    """Open an archive and yield a buffered stream and whether it is gzip-compressed."""
    filesystem, fs_path = resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_file(fs_path), 2**20) as stream:
        yield stream, stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
