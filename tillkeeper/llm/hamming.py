"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes, tracks the Hamming distance between their prefixes, and
prunes a pair as soon as it exceeds the maximum. Pairs too large for one task are expanded in
Spark, which spreads a dense cluster across tasks. The rest are traversed to the leaves in a task.

Almost nothing can be pruned near the root, so those levels would dominate the runtime. However,
if at most k bits differ, one of k + 1 bit blocks must match exactly. We therefore build one trie
per block, with that block rotated into the high bits, and start the traversal below the block
with each node paired with itself.
"""

from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.arrays import sizes_to_offsets, run_starts
from tillkeeper.llm.batches import batch_builder
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize

MAX_PAIR_ROWS = 50_000
BITS_PER_STEP = 2
PAIRS_PER_STEP = 2**16

# Key columns of a node pair: trie index, depth, and both node prefixes, stored in the high bits.
_PAIR = ["trie", "depth", "left", "right"]
_LINKS = "node long, target long"


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_rows: int = MAX_PAIR_ROWS
) -> DataFrame:
    """Return (node, target) edges that connect fingerprints within `max_distance` bits.

    `fingerprints` must have a single `fingerprint` column of distinct longs. Each task reduces its
    matches to a spanning forest, which preserves the connected components exactly without
    emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64 or max_pair_rows < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_pair_rows at least 2"
        )
    depth = 64 // (max_distance + 1)
    rotations = [
        _rotate_left(F.col("fingerprint"), trie * depth)
        for trie in range(max_distance + 1)
    ]
    keys = F.posexplode(F.array(rotations)).alias("trie", "key")
    members = fingerprints.select("fingerprint", keys).withColumns(
        {"depth": F.lit(depth), "left": _path(depth), "right": _path(depth)}
    )

    small_pair_dfs = []
    while True:
        large_pairs = materialize(
            members.groupBy(_PAIR)
            .agg(
                F.count("*").alias("rows"),
                (F.min(_path(depth)) < F.max(_path(depth))).alias("both"),
            )
            .filter(F.col("rows") > max_pair_rows)
        )
        if large_pairs.isEmpty():
            break
        small_pair_dfs.append(skew_aware_join(members, large_pairs, _PAIR, "left_anti"))
        pairs_to_split = large_pairs.filter(
            F.col("both") | (F.col("left") == F.col("right"))
        )
        next_depth = min(depth + BITS_PER_STEP, 64)
        skewed_df = skew_aware_join(members, pairs_to_split, _PAIR, "left_semi")
        members, depth = (
            materialize(_child_pairs(skewed_df, depth, next_depth, max_distance)),
            next_depth,
        )

    build_batch = batch_builder(_LINKS)

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_node_pair(batches):
            parents = np.arange(len(rows["key"]))
            for left, right in _find_near_leaves(rows, max_distance):
                _union_sets(parents, left, right)
            linked = np.flatnonzero(parents != np.arange(len(parents)))
            yield build_batch(
                rows["fingerprint"][linked],
                rows["fingerprint"][_find_roots(parents, linked)],
            )

    unsigned_order = F.col("key").bitwiseXOR(F.lit(-(2**63)))
    return (
        reduce(DataFrame.unionByName, small_pair_dfs, members)
        .repartition(*_PAIR)
        .sortWithinPartitions(*_PAIR, unsigned_order)
        .mapInArrow(find_partition_edges, _LINKS)
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, (64 - bits) % 64)
    )


def _path(depth: int) -> Column:
    return F.col("key").bitwiseAND(F.lit(-(1 << (64 - depth))).cast("long"))


def _child_pairs(
    members: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Pair each row's node at `next_depth` with the other node's descendants within the limit."""
    other_prefix = F.col("left").bitwiseXOR(F.col("right")).bitwiseXOR(_path(depth))
    descendants = [
        other_prefix.bitwiseOR(F.shiftleft(F.lit(branch).cast("long"), 64 - next_depth))
        for branch in range(2 ** (next_depth - depth))
    ]
    prefix = _path(next_depth)
    partner = F.col("partner")
    pair_cols = dict(
        depth=F.lit(next_depth),
        left=F.least(prefix, partner),
        right=F.greatest(prefix, partner),
    )
    return (
        members.withColumn("partner", F.explode(F.array(descendants)))
        .filter(F.bit_count(prefix.bitwiseXOR(partner)) <= max_distance)
        .withColumns(pair_cols)
        .drop("partner")
    )


def _rebatch_by_node_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch sorted input so that no node pair spans a batch boundary."""

    def to_numpy_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {name: batch[name].to_numpy() for name in batch.schema.names}

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_pair_start = run_starts(*(rows[name].to_numpy() for name in _PAIR)).max(
            initial=0
        )
        pending = [rows.slice(last_pair_start)]
        if last_pair_start:
            yield to_numpy_columns(rows.slice(0, last_pair_start))
    yield from (to_numpy_columns(remainder) for remainder in pending if len(remainder))


def _find_near_leaves(
    rows: dict[str, np.ndarray], max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse all node pairs in a batch and yield the row indices of leaves within the limit.

    Keys are sorted, so each node is a contiguous row range that splits into two children on the
    next bit. Depth-first traversal bounds the number of pairs held in memory.
    """
    keys = rows["key"].view(np.uint64)

    @cache
    def count_zeros_before(depth: int) -> np.ndarray:
        return sizes_to_offsets((keys >> (63 - depth)) & 1 == 0).astype(np.int32)

    def split_node(start: np.ndarray, stop: np.ndarray, depth: int) -> tuple:
        split = (
            start + count_zeros_before(depth)[stop] - count_zeros_before(depth)[start]
        )
        return (start, split), (split, stop)

    stack = list(_initial_pairs(rows, keys))
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        left_start, left_stop, right_start, right_stop, distances = pairs[
            :, ~is_leaf_pair
        ]
        lefts, rights = split_node(left_start, left_stop, depth), split_node(
            right_start, right_stop, depth
        )
        children = np.hstack(
            [
                [*lefts[a], *rights[b], distances + (a != b)]
                for a in (0, 1)
                for b in (0, 1)
            ]
        )
        # Drop empty nodes, and the mirrored duplicate produced by pairing a node with itself.
        is_valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        stack.append((depth + 1, children[:, is_valid & (children[4] <= max_distance)]))


def _initial_pairs(
    rows: dict[str, np.ndarray], keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the batch's node pairs by depth, each as two row ranges and their prefix distance."""
    starts = run_starts(*(rows[name] for name in _PAIR))
    stops = np.append(starts[1:], len(keys))
    prefixes = keys >> (64 - rows["depth"]).astype(np.uint64)
    in_first_node = prefixes == np.repeat(prefixes[starts], stops - starts)
    splits = starts + np.add.reduceat(in_first_node, starts, dtype=np.int64)
    distances = np.bitwise_count((rows["left"] ^ rows["right"])[starts].view(np.uint64))
    pairs = np.array(
        [starts, splits, np.where(distances, splits, starts), stops, distances],
        np.int32,
    )
    for depth in np.unique(rows["depth"][starts]).tolist():
        yield depth, pairs[:, (rows["depth"][starts] == depth) & (pairs[2] < pairs[3])]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path compression."""
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
