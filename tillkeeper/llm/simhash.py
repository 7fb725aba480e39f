"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillkeeper.llm.batches import annotate
from tillkeeper.llm.hamming import find_hamming_edges
from tillkeeper.operators.graphs import connected_components
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` and the 64-bit SimHash `fingerprint` (a long) of each full `text`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is 1 if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates, so ties give 0. A text
    shorter than `shingle_words` forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        bits = [_majority_bits(text or b"", shingle_words) for text in texts]
        return [np.packbits(bits).view(">i8").astype(np.int64)]

    return annotate(docs, fingerprint_batch, "fingerprint long", keep_cols)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `keep_cols`, `fingerprint` and `component_id`.

    Documents share an edge if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search. All blank texts form one component. Duplicate rows and rows with null ids
    are preserved; a component with only null ids has a null `component_id`. Empty input returns
    no rows, and extra columns not in `keep_cols` are ignored.
    """
    keep_cols = [
        name
        for name in keep_cols
        if name not in ("doc_id", "fingerprint", "component_id")
    ]
    rows = docs.select("text", F.struct("doc_id", *keep_cols).alias("row"))
    clustered = _with_leaders(rows, shingle_words, max_distance)
    return clustered.select(
        "row.*", "fingerprint", F.col("leader.row.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept (nulls last). Exact duplicates collapse to one row, and
    ties between different texts with the same id are broken by the lower text hash.
    """
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    clustered = _with_leaders(docs.select("text", row_key), shingle_words, max_distance)
    key_stats = clustered.groupBy("row").agg(
        F.bool_or(F.col("row") == F.col("leader.row")).alias("leads"),
        F.count("*").alias("copies"),
    )
    # Most rows are unique, so joining against only the duplicate keys keeps the join small.
    duplicate_keys = materialize(
        key_stats.filter(~F.col("leads") | (F.col("copies") > 1))
    )
    rows = docs.select(row_key, F.struct("*").alias("columns"))
    deduped = skew_aware_join(rows, duplicate_keys.select("row"), "row", "left_anti")
    duplicate_leader_keys = duplicate_keys.filter("leads").select("row")
    if not duplicate_leader_keys.isEmpty():
        deduped_leaders = skew_aware_join(
            rows, duplicate_leader_keys, "row", "left_semi"
        ).dropDuplicates(["row"])
        deduped = deduped.unionByName(deduped_leaders)
    return deduped.select("columns.*")


def _with_leaders(rows: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Map (row, text) to (row, fingerprint, leader).

    `leader.row` is the smallest row in the connected component, with null ids ordered last.
    """
    fingerprinted = materialize(fingerprints(rows, shingle_words, ["row"]))
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("lacks_id"), "row")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )
    labeled_nodes = materialize(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders = labeled_nodes.groupBy("component").agg(F.min("leader").alias("leader"))
    leader_lookup = skew_aware_join(
        labeled_nodes.drop("leader"), leaders, "component"
    ).drop("component")
    return skew_aware_join(fingerprinted, leader_lookup, "fingerprint")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(words) - size + 1
