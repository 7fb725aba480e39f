"""Subword segmentation expressed as a relational query.

The substrings of a word that match a vocabulary piece form the edges of its lattice, and a Viterbi
fold finds the minimum-cost path. In a unigram model, an edge's cost is its negated score.

BPE scores are merge ranks, so summing them would not reproduce BPE segmentation. Instead, an edge's
cost is the list of merges that build its piece, each encoded as rank and position. Costs are added
by merging the sorted lists. The lower-cost list has the earlier merge at the first difference, or
is the longer if one is a prefix of the other. The minimum-cost path therefore applies every merge
as early as possible, which matches BPE.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.expressions import once
from tillkeeper.llm.piece_model import MAX_WORD_CHARS, PieceModel

# Unigram penalty for an out-of-vocabulary character, added to the cost of the rarest piece.
UNKNOWN_PENALTY = 10.0

# A merge is packed as three base-MAX_WORD_CHARS digits: the rank and position that set its order,
# and the boundary it removes. This sentinel sorts after every merge and removes no boundary.
_END_OF_MERGES = 2**62


def segment(
    words: DataFrame, model: PieceModel, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Tokenize distinct (word, *group_cols) rows, returning (word, *group_cols, ids).

    Words must not exceed `MAX_WORD_CHARS`. The piece table is broadcast; `PieceModel` limits its
    size. If `words` is already partitioned by some of its columns, the edges are grouped without
    a shuffle.
    """
    paths = _MergePaths(model) if model.is_bpe else _UnigramPaths(model)
    pieces = words.sparkSession.createDataFrame(paths.piece_costs)
    start, size = F.col("start"), F.col("size")
    edges = (
        words.select("word", *group_cols)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
        .withColumn("rest", F.substring("word", start + 1, F.lit(model.longest_piece)))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("rest"))))
        .withColumn("piece", F.left("rest", size))
        .join(F.broadcast(pieces), "piece", "left")
        .filter(F.col("id").isNotNull() | (size == 1))
    )
    # An out-of-vocabulary character also gets an edge, with its negated 1-based position as ID.
    edge = F.struct(
        start,
        (start + size).alias("stop"),
        F.coalesce("id", -start - 1).alias("id"),
        "cost",
    )
    lattices = edges.groupBy("word", *group_cols).agg(
        F.collect_list(edge).alias("edges")
    )

    def add_best_path(best_paths: Column, stop: Column) -> Column:
        """Append the minimum-cost path to `stop`, given the best paths to all earlier positions."""
        incoming = F.filter("edges", lambda edge: edge.stop == stop)
        candidates = F.transform(
            incoming, lambda edge: paths.extend(best_paths[edge.start], edge)
        )
        return F.concat(best_paths, F.array(F.array_min(candidates)))

    def extract_token_ids(best_paths: Column) -> Column:
        ids = once(paths.cuts(F.element_at(best_paths, -1)), _ids_between_cuts)
        return once(ids, lambda ids: _apply_byte_fallback(ids, model))

    stops = F.sequence(F.lit(1), F.length("word"))
    ids = F.aggregate(stops, F.array(paths.empty), add_best_path, extract_token_ids)
    return lattices.select("word", *group_cols, ids.alias("ids"))


class _UnigramPaths:
    """Unigram lattice paths, each represented by its total cost and token boundaries."""

    def __init__(self, model: PieceModel):
        scores = model.pieces["score"]
        self.piece_costs = model.pieces.drop("score").append_column(
            "cost", pc.negate(scores)
        )
        self.empty = F.struct(F.lit(0.0).alias("cost"), F.array(F.lit(0)).alias("cuts"))
        self._unknown_cost = F.lit(UNKNOWN_PENALTY - pc.min(scores).as_py())

    def extend(self, path: Column, edge: Column) -> Column:
        cost = path.cost + F.coalesce(edge.cost, self._unknown_cost)
        return F.struct(
            cost.alias("cost"), F.concat(path.cuts, F.array(edge.stop)).alias("cuts")
        )

    def cuts(self, path: Column) -> Column:
        return path.cuts


class _MergePaths:
    """BPE lattice paths, each a sorted list of merges. Unmerged positions are token boundaries."""

    def __init__(self, model: PieceModel):
        ranks = pc.rank(model.pieces["score"], "descending", tiebreaker="dense")
        piece_ranks = dict(zip(model.pieces["piece"].to_pylist(), ranks.to_pylist()))
        merges = [_bpe_merges(piece, piece_ranks) for piece in piece_ranks]
        costs = pa.array([steps or None for steps in merges], pa.list_(pa.int64()))
        is_reachable = [
            len(steps) == len(piece) - 1 for piece, steps in zip(piece_ranks, merges)
        ]
        table = model.pieces.drop("score").append_column("cost", costs)
        self.piece_costs = table.filter(is_reachable)
        self.empty = F.array(F.lit(_END_OF_MERGES))

    def extend(self, path: Column, edge: Column) -> Column:
        offset = edge.start * F.lit(MAX_WORD_CHARS + 1).cast("long")
        merges = F.transform(edge.cost, lambda merge: merge + offset)
        return F.when(edge.cost.isNull(), path).otherwise(
            F.sort_array(F.concat(path, merges))
        )

    def cuts(self, path: Column) -> Column:
        merged_positions = F.transform(
            path, lambda merge: (merge % MAX_WORD_CHARS).cast("int")
        )
        stops = F.array_except(F.sequence(F.lit(1), F.length("word")), merged_positions)
        return F.concat(F.array(F.lit(0)), stops)


def _ids_between_cuts(cuts: Column) -> Column:
    def is_on_path(edge: Column) -> Column:
        return F.get(cuts, F.array_position(cuts, edge.start).cast("int")) == edge.stop

    return F.sort_array(F.filter("edges", is_on_path)).id


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    """Encode out-of-vocabulary characters as byte pieces if available, else as the unknown ID."""
    if model.first_byte_id is None:
        return F.transform(
            ids, lambda token: F.when(token >= 0, token).otherwise(model.unknown_id)
        )

    def expand_token(token: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", -token, F.lit(1))), F.lit(".."), 0
        )
        byte_ids = F.transform(
            hex_bytes,
            lambda byte: F.conv(byte, 16, 10).cast("int") + model.first_byte_id,
        )
        return F.when(token >= 0, F.array(token)).otherwise(byte_ids)

    return F.when(F.array_min(ids) >= 0, ids).otherwise(
        F.flatten(F.transform(ids, expand_token))
    )


def _bpe_merges(piece: str, piece_ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges for a piece in isolation. No merge precedes one it depends on."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    merge_order = 0
    while candidates := [
        piece_ranks[pair] * MAX_WORD_CHARS + boundary
        for start, boundary, stop in zip(boundaries, boundaries[1:], boundaries[2:])
        if (pair := piece[start:stop]) in piece_ranks
    ]:
        merge_order = max(merge_order, min(candidates))
        position = min(candidates) % MAX_WORD_CHARS
        boundaries.remove(position)
        merges.append(merge_order * MAX_WORD_CHARS + position)
    return merges
