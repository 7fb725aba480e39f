"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. Only its
128-bit hash is shuffled. Each index shard maps its distinct hashes to three arrays: fingerprint,
document count, and owner (the document that retains the line). Most lines occur in only one
document; these are not stored, so their lookups find no matching fingerprint.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillkeeper.llm.batches import (
    annotate,
    batch_builder,
    map_batches,
    iter_text_chunks,
    valid_text,
)
from tillkeeper.llm.perfect_hash import PerfectHash
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize

KEYS_PER_SHARD = 2**16
PROBES_PER_TASK = 2**20
MAX_BROADCAST_BYTES = 32 * 2**20
# Fingerprint, document count, owner ID, and under one byte of perfect hash overhead.
BYTES_PER_KEY = 8 + 4 + 8 + 1

_CHUNK_BYTES = 4 * 2**20
_SHARDS = (
    "shard long, occurrences long, level_sizes array<long>, bitmap binary, "
    "fingerprints binary, counts binary, owners binary"
)
_PROBES = "doc_id long, text_hash long, line int, hash long, fingerprint long"
_CLEANED = {"text": "string", "n_lines": "long", "n_dropped": "long"}


@dataclass(frozen=True)
class LineIndex:
    """Materialized index of line keys of at least `min_chars` found in two or more documents."""

    shards: DataFrame
    n_shards: int
    n_shared_keys: int
    n_keys: int
    min_chars: int


def build_index(
    docs: DataFrame, min_chars: int = 20, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Compute each line's document frequency and build the index shards, one per task."""
    line_counts = materialize(
        _build_probes(docs, min_chars)
        .groupBy("hash", "fingerprint")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("owner"),
        )
    )
    is_shared = F.col("documents") > 1
    n_keys, n_shared = line_counts.agg(F.count("*"), F.count_if(is_shared)).first()
    n_shards = max(1, math.ceil(n_shared / keys_per_shard))
    build_batch = batch_builder(_SHARDS)

    def build_shard(lines: pa.Table) -> pa.Table:
        keys = _hash_keys(lines)
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        doc_counts = lines["documents"].to_numpy()
        arrays = (
            perfect_hash.bitmap,
            keys[slot_order, 1].astype("<u8"),
            np.minimum(doc_counts[slot_order], 2**32 - 1).astype("<u4"),
            lines["owner"].to_numpy()[slot_order].astype("<i8"),
        )
        header = lines["shard"][0].as_py(), doc_counts.sum(), perfect_hash.level_sizes
        return pa.table(
            build_batch(
                *([value] for value in (*header, *map(np.ndarray.tobytes, arrays)))
            )
        )

    shards = (
        line_counts.filter(is_shared)
        .withColumn("shard", F.pmod("hash", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARDS)
    )
    return LineIndex(materialize(shards), n_shards, n_shared, n_keys, min_chars)


def drop_duplicate_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 3,
    keep: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns `doc_id`, the `keep` columns, the cleaned `text`, the original `n_lines` and
    `n_dropped`. Lines whose key occurs in at least `min_documents` documents are removed from all
    but the one with the largest `doc_id`. An index of up to `max_broadcast_bytes` is broadcast;
    for a larger one, the probes are shuffled to the shards.

    Null or empty text counts as one empty line and is returned empty. Text is never truncated.
    Rows with the same ID count as one document but each produce an output row. Rows with a null ID
    are cleaned but not counted. Empty input returns no rows; columns not in `keep` are ignored.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    keep = ["doc_id", *(name for name in keep if name not in ("doc_id", *_CLEANED))]
    if index.n_shared_keys * BYTES_PER_KEY <= max_broadcast_bytes:
        return _probe_with_broadcast(docs, index, min_documents, keep)
    return _probe_with_shuffle(docs, index, min_documents, keep)


class _Shard:
    """A deserialized index shard."""

    def __init__(self, row: dict):
        self.function = PerfectHash(
            np.frombuffer(row["bitmap"], "<u8"), row["level_sizes"]
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4")
        self.owners = np.frombuffer(row["owners"], "<i8")

    def drops(
        self, keys: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (key, document) pairs whose line should be dropped."""
        slots = self.function.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        has_id = np.asarray(doc_ids.is_valid())
        is_owner = has_id & (self.owners[slots] == doc_ids.fill_null(0).to_numpy())
        return is_indexed & (self.counts[slots] >= min_documents) & ~is_owner


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int, keep: list[str]
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards

    def deduplicate_chunk(chunk: pa.RecordBatch) -> tuple:
        doc_lines, row_indices, line_numbers, keys = _hash_lines(
            chunk["text"], min_chars
        )
        shard_ids = keys[:, 0].astype(np.int64) % n_shards
        drop_mask = np.zeros(len(keys), bool)
        for shard in broadcast_shards.value:
            key_indices = np.flatnonzero(shard_ids == shard["shard"])
            doc_ids = chunk["doc_id"].take(row_indices[key_indices])
            drop_mask[key_indices] = _Shard(shard).drops(
                keys[key_indices], doc_ids, min_documents
            )
        for row, line_number in zip(
            row_indices[drop_mask].tolist(), line_numbers[drop_mask].tolist()
        ):
            doc_lines[row][line_number] = None
        cleaned = [
            b"\n".join([line for line in lines if line is not None])
            for lines in doc_lines
        ]
        return (
            cleaned,
            list(map(len, doc_lines)),
            np.bincount(row_indices[drop_mask], minlength=len(chunk)),
        )

    min_chars = index.min_chars
    added_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CLEANED.items()
    )
    return annotate(docs, deduplicate_chunk, added_schema, keep, _CHUNK_BYTES)


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, keep: list[str]
) -> DataFrame:
    """Drop duplicate lines using a salted cogroup of probes and index shards.

    Each shard is replicated once per `PROBES_PER_TASK` expected probes, including hot keys.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids = probes["doc_id"].combine_chunks()
        drop_mask = _Shard(shard.to_pylist()[0]).drops(
            _hash_keys(probes), doc_ids, min_documents
        )
        return probes.select(["doc_id", "text_hash", "line"]).filter(
            pa.array(drop_mask)
        )

    expected_probes = F.col("occurrences") + index.n_keys / index.n_shards
    n_replicas = F.ceil(expected_probes / PROBES_PER_TASK).alias("copies")
    shard_id = F.pmod("hash", F.lit(index.n_shards))
    probes = _build_probes(docs, index.min_chars).withColumn("shard", shard_id)
    probes = skew_aware_join(probes, index.shards.select("shard", n_replicas), "shard")
    probes = probes.withColumn(
        "copy", F.pmod(F.xxhash64("doc_id", "text_hash", "line"), "copies")
    )
    shards = index.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    dropped_lines = materialize(
        probes.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id long, text_hash long, line int")
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(F.collect_set("line").alias("dropped"))
    )

    text = F.coalesce(valid_text(), F.lit(""))
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())
    keyed_docs = docs.select(
        join_key.alias("document"), F.struct(*keep).alias("row"), text.alias("text")
    )
    joined_docs = skew_aware_join(keyed_docs, dropped_lines, "document", "left").select(
        "row",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return joined_docs.select(
        "row.*",
        F.concat_ws(
            "\n", F.transform(retained_indices, lambda i: F.col("lines")[i])
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _build_probes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one narrow probe row per line whose key has at least `min_chars` characters."""
    build_batch = batch_builder(_PROBES)

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            _, row_indices, line_numbers, keys = _hash_lines(chunk["text"], min_chars)
            doc_keys = chunk.select(["doc_id", "text_hash"]).take(row_indices)
            yield build_batch(*doc_keys.columns, line_numbers, *keys.astype(np.int64).T)

    projected_docs = docs.select(
        F.col("doc_id").cast("long"), _text_hash(), valid_text()
    )
    return map_batches(projected_docs, hash_batches, _PROBES)


def _text_hash():
    """Return a hash column that distinguishes texts with duplicate or null IDs."""
    return F.xxhash64("text").alias("text_hash")


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into lines and hash the keys with at least `min_chars` characters.

    Returns the lines of each text, then the row index, line number and hash of each hashed key.
    """
    doc_lines = [
        (text or b"").split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    row_indices, line_numbers, digests = [], [], []
    for row, lines in enumerate(doc_lines):
        for line_number, line in enumerate(lines):
            key = line.strip().lower()
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                row_indices.append(row)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return (
        doc_lines,
        np.array(row_indices, np.int64),
        np.array(line_numbers, np.int32),
        keys,
    )


def _hash_keys(lines: pa.Table) -> np.ndarray:
    halves = lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()
    return np.column_stack(halves).astype(np.uint64)
