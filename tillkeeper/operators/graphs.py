"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to a scratch table to truncate lineage, so query plans stay small
and losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.money import zero_if_null
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root, given at most one outgoing (node, target) edge per node.

    Returns (node, end, depth), where `end` is the first target with no outgoing edge. Both `end`
    and `depth` are null if the chain leads to a cycle.

    Uses pointer jumping, which doubles the distance covered per iteration. Each iteration resolves
    at least one node while any acyclic chain is pending, so if none is resolved, only nodes that
    lead to cycles remain.
    """
    pending = materialize(
        edges.select(
            "node", F.col("target").alias("end"), F.lit(1).cast("long").alias("depth")
        )
    )
    resolved = pending.limit(0)
    while True:
        hops = _as_hops(pending, False).unionByName(_as_hops(resolved, True))
        extended = materialize(
            skew_aware_join(pending, hops, "end", "left").select(
                "node",
                F.coalesce("hop_end", "end").alias("end"),
                (F.col("depth") + zero_if_null("hop_depth")).alias("depth"),
                F.coalesce("is_final", F.lit(True)).alias("is_final"),
            )
        )
        newly_resolved = extended.filter("is_final").drop("is_final")
        if newly_resolved.isEmpty():
            return resolved.unionByName(
                pending.select("node"), allowMissingColumns=True
            )
        resolved = resolved.unionByName(newly_resolved)
        pending = extended.filter(~F.col("is_final")).drop("is_final")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths over (node, target) edges as (node, target, depth).

    `depth` is the hop count, and self-pairs are excluded. A shortest path of n + 1 to 2n hops is
    one of exactly n followed by one of at most n, so each iteration doubles the maximum depth and
    extends only the longest paths.
    """
    paths = frontier = _one_hop_paths(edges)
    max_depth = 1
    while not frontier.isEmpty():
        new_paths = _find_new_paths(frontier, max_depth, paths)
        max_depth *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("depth") == max_depth)
    return paths


def shortest_paths_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the `shortest_paths` whose `target` is in `targets`, without computing all pairs.

    The only other state is the set of jumps of exactly 1, 2, 4, ... hops, one length at a time.
    """
    jumps, jump_length = _one_hop_paths(edges), 1
    paths = materialize(
        skew_aware_join(jumps, targets, "target", "left_semi").select(jumps.columns)
    )
    while not (new_paths := _find_new_paths(jumps, jump_length, paths)).isEmpty():
        paths = paths.unionByName(new_paths)
        jump_length = 2 * jump_length
        jumps = materialize(
            _join_paths(jumps, jumps).select("node", "target").distinct()
        )
    return paths


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node joined to another by undirected (node, target) edges.

    `component` is an arbitrary node of the component. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the neighbour with the lowest hash, which shrinks
    the graph by a constant fraction per iteration regardless of its topology.
    """
    contractions = []
    edges = _to_undirected(input_edges)
    while not edges.isEmpty():
        # Use each seed twice so a hub can inherit the lowest hash, then merge all its neighbours.
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions) // 2)
        )
        contractions.append(representatives)
        half_relabelled = skew_aware_join(edges, representatives, "node").select(
            F.col("target").alias("node"), F.col("leader").alias("target")
        )
        relabelled = skew_aware_join(
            half_relabelled, representatives, "node", keys_like=_reverse_edges(edges)
        )
        edges = _to_undirected(
            relabelled.select(F.col("leader").alias("node"), "target")
        )

    labels = edges.select("node", F.col("target").alias("component")).limit(0)
    for representatives in reversed(contractions):
        representative_labels = labels.withColumnRenamed("node", "leader")
        labels = skew_aware_join(
            representatives, representative_labels, "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.filter(F.col("node") != F.col("target")).distinct()
    return materialize(distinct_edges.withColumn("depth", F.lit(1)))


def _join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    prefixes = left.select("node", F.col("target").alias("via"))
    joined = skew_aware_join(prefixes, right.withColumnRenamed("node", "via"), "via")
    return joined.filter(F.col("node") != F.col("target"))


def _find_new_paths(jumps: DataFrame, jump_length: int, paths: DataFrame) -> DataFrame:
    """Prepend `jumps` of `jump_length` hops to `paths` and return the newly connected pairs."""
    return materialize(
        _join_paths(jumps, paths)
        .groupBy("node", "target")
        .agg((F.min("depth") + jump_length).alias("depth"))
        .join(paths, ["node", "target"], "left_anti")
    )


def _as_hops(chains: DataFrame, is_final: bool) -> DataFrame:
    return chains.select(
        F.col("node").alias("end"),
        F.col("end").alias("hop_end"),
        F.col("depth").alias("hop_depth"),
        F.lit(is_final).alias("is_final"),
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "target").alias("node"), F.greatest(
        "node", "target"
    ).alias("target")
    return materialize(
        edges.filter(F.col("node") != F.col("target")).select(*endpoints).distinct()
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("target").alias("node"), F.col("node").alias("target"))


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node_hash = F.xxhash64("node", F.lit(seed))
    target_hash = F.xxhash64("target", F.lit(seed))
    representative = F.when(target_hash < node_hash, F.col("target")).otherwise(
        F.col("node")
    )
    return (
        edges.unionByName(_reverse_edges(edges))
        .groupBy("node")
        .agg(F.min_by("target", target_hash).alias("target"))
        .select("node", representative.alias("leader"))
    )
