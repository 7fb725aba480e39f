import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import documents, edge_case_rows, random_text
from tests.support import assert_matches_sql, physical_plan, collect_tuples
from tillkeeper.llm import lines, queries
from tillkeeper.llm.perfect_hash import PerfectHash
from tillkeeper.llm.queries_sql import DEDUPLICATE_LINES

BROADCAST_LIMITS = {"broadcast": lines.MAX_BROADCAST_BYTES, "routed": -1}


def naive_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    max_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        input_lines = (text or "").split("\n")
        output_lines = [
            line
            for line in input_lines
            if max_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(output_lines), len(input_lines), len(input_lines) - len(
            output_lines
        )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bitmap.nbytes <= 64 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("way", BROADCAST_LIMITS)
def test_broadcast_and_join_strategies_match_naive_dedup(
    spark, cluster_like, monkeypatch, way
):
    monkeypatch.setattr(lines, "PROBES_PER_TASK", 100)
    rng = random.Random(2)
    banner = "This Banner is on every page"
    line_pool = [random_text(n, 4) for n in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " \r",
    ]
    line_pool += [banner, banner.upper() + "\r", f"\t{banner}", f" {banner}"] * 20
    rows = [(n - 50, "\n".join(rng.choices(line_pool, k=n % 9))) for n in range(200)]
    rare_line = "only two documents have this line"
    rows += [
        *edge_case_rows(),
        (None, banner),
        *[(500, f"{rare_line}\n{rare_line}")] * 2,
        (501, rare_line),
    ]

    docs = documents(spark, rows)
    index = lines.build_index(docs, keys_per_shard=20)
    deduped_df = lines.drop_duplicate_lines(
        docs, index, max_broadcast_bytes=BROADCAST_LIMITS[way]
    )
    assert index.n_shards > 3
    assert ("Join" in physical_plan(deduped_df)) == (way == "routed")
    assert Counter(collect_tuples(deduped_df)) == Counter(naive_line_dedup(rows))


@pytest.mark.parametrize("way", BROADCAST_LIMITS)
@pytest.mark.parametrize("rows", [[], [(1, "a line that no other document has")]])
def test_text_without_duplicate_lines_is_unchanged(spark, way, rows):
    docs = documents(spark, rows)
    deduped_df = lines.drop_duplicate_lines(
        docs, lines.build_index(docs), 3, ["row"], BROADCAST_LIMITS[way]
    )
    assert collect_tuples(deduped_df) == [
        (doc_id, "clash", text, 1, 0) for doc_id, text in rows
    ]


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.deduplicate_lines(spark, small_dir), DEDUPLICATE_LINES, small_dir
    )
