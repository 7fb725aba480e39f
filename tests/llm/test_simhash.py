import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import documents, edge_case_rows, random_text, table
from tests.support import lookup, collect_tuples
from tillkeeper.llm import hamming, queries, simhash
from tillkeeper.llm.corpus import read_corpus_table


def naive_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("budget", "max_pair_rows"), [(3, 10_000), (3, 60), (0, 10), (6, 10_000)]
)
def test_trie_join_components_match_all_pairs_comparison(
    spark, monkeypatch, budget, max_pair_rows
):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 500)
    rng = random.Random(budget)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 4, 7, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # Skew the data toward one trie node so that Spark has to split it.
    for _ in range(150):
        fingerprints.append(
            0xABCD << 48 | rng.getrandbits(14) << 34 | rng.getrandbits(3) << 15
        )
    signed_values = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}

    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in signed_values]
    )
    edges = collect_tuples(
        hamming.find_hamming_edges(fingerprints_df, budget, max_pair_rows)
    )
    similar_pairs = [
        pair
        for pair in combinations(signed_values, 2)
        if hamming_distance(*pair) <= budget
    ]
    assert naive_connected_components(
        signed_values, edges
    ) == naive_connected_components(signed_values, similar_pairs)


def test_dense_cluster_is_connected_by_sparse_edges(spark):
    hypercube_df = spark.range(2048).toDF("fingerprint")
    edges = collect_tuples(hamming.find_hamming_edges(hypercube_df, 3))
    assert len(edges) < 4 * 2048
    assert set(naive_connected_components(range(2048), edges).values()) == {0}


def test_handles_edge_case_rows(spark):
    actual = collect_tuples(
        simhash.find_near_duplicates(documents(spark, edge_case_rows()))
    )
    blank_ids = {-(2**63), -1, 0}
    assert Counter(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
    ) == Counter(
        (
            doc_id,
            naive_fingerprint(text),
            min(blank_ids) if doc_id in blank_ids else doc_id,
        )
        for doc_id, text in edge_case_rows()
    )
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(spark):
    fingerprints_df = simhash.fingerprints(
        documents(spark, [(1, " A\tÉ "), (2, "a b c d")])
    )
    hashes = spark.sql(
        "SELECT xxhash64('a É'), xxhash64('a b c'), xxhash64('b c d')"
    ).first()
    assert lookup(fingerprints_df, "doc_id", "fingerprint") == {
        1: hashes[0],
        2: hashes[1] & hashes[2],
    }


def test_dedup_keeps_one_row_per_cluster(spark):
    text = random_text(1, 3000)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, "alone"),
    ]
    docs = documents(
        spark, [*rows, (8, None), (9, ""), (5, "another text under a used id")]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(
        collect_tuples(deduped_df, "doc_id", F.left("text", F.lit(5)))
    ) == Counter([(3, text[:5]), (None, "alone"), (8, None), (5, "anoth")])


def test_query_matches_all_pairs_comparison(spark, small_dir, cluster_like):
    texts = lookup(read_corpus_table(spark, small_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: naive_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    cluster_ids = naive_connected_components(fingerprints, edges)
    assert sorted(collect_tuples(queries.group_near_duplicates(spark, small_dir))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
