"""Validate the graph traversal operators against pure-Python reference results."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from tests.support import lookup, collect_tuples
from tillkeeper.operators import graphs
from tillkeeper.operators.rows import create_small_df


def make_edges(spark, edges):
    return create_small_df(
        spark, (dict(node=a, target=b) for a, b in edges), "node long, target long"
    )


def shortest_distances(edges, start):
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier:
        depth += 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture
def tables_written():
    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        yield materialize_spy


def test_resolve_chain_roots_handles_long_chains_and_detects_cycles(
    spark, tables_written
):
    chain = [(n, n - 1) for n in range(1, 257)]
    cycles = [
        (1000, 1000),
        (1001, 1000),
        (1002, 1003),
        (1003, 1004),
        (1004, 1002),
        (1005, 1001),
    ]
    roots = lookup(
        graphs.resolve_chain_roots(make_edges(spark, chain + cycles)),
        "node",
        "end",
        "depth",
    )
    assert roots == {n: (0, n) for n, _ in chain} | {n: (None, None) for n, _ in cycles}
    assert tables_written.call_count <= 12


def test_shortest_paths_match_breadth_first_search(spark, tables_written):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(70)] + [(70, 60), (5, 5), (10, 14), (10, 14)]
    edges += [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(45)]
    expected = [
        (a, b, n)
        for a in dict(edges)
        for b, n in shortest_distances(edges, a).items()
        if n
    ]
    assert sorted(
        collect_tuples(graphs.shortest_paths(make_edges(spark, edges)))
    ) == sorted(expected)
    assert tables_written.call_count <= 9

    targets_df = spark.range(65, 130, 20).toDF("target")
    paths_df = graphs.shortest_paths_to(make_edges(spark, edges), targets_df).select(
        "node", "target", "depth"
    )
    assert sorted(collect_tuples(paths_df)) == sorted(
        path for path in expected if path[1] in (65, 105, 125)
    )


def test_connected_components_on_path_star_and_random_graphs(
    spark, cluster_like, tables_written
):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(n, 5000) for n in range(1000, 4000)]
    edges += [(-rng.randrange(1, 200), -rng.randrange(200, 400)) for _ in range(150)]
    members = defaultdict(set)
    components_df = graphs.connected_components(
        make_edges(spark, [*edges, (9999, 9999)])
    )
    for node, component in lookup(components_df, "node", "component").items():
        members[component].add(node)

    undirected_edges = edges + [(b, a) for a, b in edges]
    assert set().union(*members.values()) == set(dict(undirected_edges))
    assert all(
        nodes == set(shortest_distances(undirected_edges, label))
        for label, nodes in members.items()
    )
    assert tables_written.call_count <= 30
