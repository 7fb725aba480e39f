import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import lookup, physical_plan, collect_tuples
from tillkeeper.llm import bm25, decontamination, queries
from tillkeeper.llm.arrays import sizes_to_offsets
from tillkeeper.llm.corpus import read_corpus_table

ITEMS_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark item.
QUESTION = "Which straße leads from the old mill to the harbour?"
ANSWER = "The winding one"


@pytest.mark.parametrize("n_items", [1, 9, 700])
def test_bm25_search_matches_exhaustive_scoring(monkeypatch, n_items):
    monkeypatch.setattr(bm25, "BLOCKS_PER_STEP", 2000)
    rng = random.Random(n_items)

    def sample_words(count):
        return [int(rng.paretovariate(0.4)) % 900 for _ in range(count)]

    items = [sample_words(rng.randint(1, 25)) for _ in range(n_items)]
    query_terms = [set(sample_words(15) + rng.choice(items)[-6:]) for _ in range(80)]
    hashes = np.array(sum(items, []), np.uint64)
    sizes = np.array([len(item) for item in items])
    index = bm25.Bm25Index(hashes, sizes_to_offsets(sizes), sizes.clip(max=6))

    expected = {}
    doc_freq = Counter(word for item in items for word in set(item))
    for item_id, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) * n_items / len(hashes))
        scores = {
            word: math.log(
                1 + (n_items - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (term_freq * 2.2 / (term_freq + length_norm))
            for word, term_freq in Counter(item).items()
        }
        windows = (
            set(item[start : start + 6]) for start in range(max(len(item) - 5, 1))
        )
        threshold = min(sum(map(scores.get, window)) for window in windows)
        for query_id, terms in enumerate(query_terms):
            if (score := sum(scores.get(term, 0) for term in terms)) >= threshold * (
                1 - 1e-6
            ):
                expected[query_id, item_id] = score

    query_ids, terms = np.array(
        [(n, term) for n, terms in enumerate(query_terms) for term in terms]
    ).T
    terms = index.terms_of(terms.astype(np.uint64))
    *pairs, scores = index.search(query_ids[terms >= 0], terms[terms >= 0])
    assert len(scores) == len(expected) > 0
    assert dict(zip(zip(*pairs), scores)) == pytest.approx(expected)


def test_flags_13_word_but_not_12_word_excerpts_at_any_offset(spark):
    item = random_text(1, 60).split()
    filler = random_text(2, 50, "zu qui").split()
    rows = [
        (
            100 * size + pos,
            " ".join(
                filler[:pos] + item[pos : pos + size] + filler[pos:][: pos % 2 * 50]
            ),
        )
        for size in (12, 13)
        for pos in range(45)
    ]
    unrelated_items = [(n, random_text(n, 30), "") for n in (3, 4)]
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(1, " ".join(item), None), *unrelated_items]
    )
    result_df = decontamination.find_leaks(documents(spark, rows), benchmark_df)
    assert lookup(result_df, "doc_id", "contaminated") == {
        n: n >= 1300 for n, _ in rows
    }
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("max_index_bytes", [10_000, 90])
def test_question_and_answer_must_both_overlap(spark, max_index_bytes):
    items = [(1, QUESTION, ANSWER)] * 2
    items += [(2, None, None), (3, "the old", "mill"), (None, "", "a b c d e")]
    texts = {
        1: f"Q: {QUESTION.upper()}\nA: {ANSWER}!",
        2: f"{QUESTION} Nobody knows.",
        3: " ".join(reversed(f"{QUESTION} {ANSWER}".split())),
        4: f"{random_text(4, 100_000)} which straße leads from the old mill? It is the winding one",
        5: f"A, b, c, d, e. {QUESTION} {ANSWER}",
    }
    docs = documents(spark, texts.items())
    benchmark_df = with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))
    result_df = decontamination.find_leaks(
        docs, benchmark_df, max_index_bytes=max_index_bytes
    )
    assert {
        doc_id: [(leak.item_id, *leak[2:]) for leak in leaks]
        for doc_id, leaks in lookup(result_df, "doc_id", "leaks").items()
    } == {
        1: [(1, 1, 1, False)],
        2: [],
        3: [],
        4: [(1, 0.7, 1, False)],
        5: [(None, 1, 1, False), (1, 1, 1, True)],
    }


@pytest.mark.parametrize(
    "sizes", [(6, 6), (4, 3), (3, 2), (1, 4), (20, 10), (15, 0), (0, 15)]
)
def test_detects_item_with_fragments_50_words_apart(spark, sizes):
    # Split a synthetic item into question and answer, then into five-word chunks if it is long.
    parts = [[f"{prefix}{n}" for n in range(size)] for prefix, size in zip("qa", sizes)]
    step = 5 if max(sizes) >= 10 else max(sizes)
    fragments = [
        " ".join(part[pos : pos + step])
        for part in parts
        for pos in range(0, len(part), step)
    ]
    gap = f" {random_text(1, 50)} "
    rows = [(pos, f"{random_text(2, pos)} {gap.join(fragments)}") for pos in range(45)]
    rows.append((-1, fragments[0] + gap))
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(1, *map(" ".join, parts)), (2, QUESTION, ANSWER)]
    )
    result_df = decontamination.find_leaks(documents(spark, rows), benchmark_df)
    assert {
        doc_id: [(leak.item_id, *leak[2:]) for leak in leaks]
        for doc_id, leaks in lookup(result_df, "doc_id", "leaks").items()
    } == {n: [(1, 1, 1, False)] if n >= 0 else [] for n, _ in rows}


@pytest.mark.parametrize("excerpt_words, min_overlap", [(13, 0.6), (5, 1.0), (30, 0.3)])
def test_find_leaks_matches_all_pairs_comparison(spark, excerpt_words, min_overlap):
    rng = random.Random(excerpt_words)

    def sample_words(max_words):
        return random_text(rng.getrandbits(32), rng.randint(0, max_words)).split()

    def count_covered_words(part, text, ngram_size):
        starts = range(len(part) - ngram_size + 1)
        match_starts = (
            pos
            for pos in starts
            if f" {' '.join(part[pos : pos + ngram_size])} " in f" {text} "
        )
        return len(
            {pos + offset for pos in match_starts for offset in range(ngram_size)}
        )

    def is_leaked(parts, text):
        overlap_ratios = (
            count_covered_words(part, text, min(5, len(part))) / len(part)
            for part in parts
            if part
        )
        item_words = sum(parts, [])
        if len(item_words) < 5:
            return False
        return (
            count_covered_words(item_words, text, excerpt_words)
            or min(overlap_ratios) >= min_overlap
        )

    def fragment_with_noise(part):
        split_pos = rng.randint(0, len(part) + 8)
        return (
            sample_words(60)
            + part[:split_pos]
            + sample_words(60)
            + part[split_pos + rng.randint(0, 2) :]
        )

    items = [(sample_words(rng.choice([5, 25])), sample_words(8)) for _ in range(40)]
    texts = [
        " ".join(sum(map(fragment_with_noise, rng.choice(items)), []))
        for _ in range(300)
    ]
    expected = [
        [n for n, parts in enumerate(items) if is_leaked(parts, text)] for text in texts
    ]
    assert any(expected) and not all(expected)
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(n, *map(" ".join, parts)) for n, parts in enumerate(items)],
    )
    docs = documents(spark, enumerate(texts))
    result_df = decontamination.find_leaks(
        docs, benchmark_df, ["doc_id"], excerpt_words, min_overlap
    )
    assert lookup(result_df, "doc_id", "leaks.item_id") == dict(enumerate(expected))


def test_splits_items_at_answer_marker_or_last_sentence(spark):
    texts = ["One. Two? ANSWER: three. Four", "One. Two?\nThree.", "One two.", None]
    benchmark_df = decontamination.split_items(
        table(spark, "item_id long, text string", enumerate(texts))
    )
    assert collect_tuples(benchmark_df, "question", "answer") == [
        ("One. Two? ", " three. Four"),
        ("One. Two?\n", "Three."),
        ("One two.", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("items", [[], [(1, None, "")], [(1, QUESTION, ANSWER)]])
def test_edge_case_rows_are_not_flagged(spark, items):
    for rows in (edge_case_rows(), []):
        result_df = decontamination.find_leaks(
            documents(spark, rows), table(spark, ITEMS_SCHEMA, items)
        )
        assert collect_tuples(result_df) == [(doc_id, False, []) for doc_id, _ in rows]


def test_query_finds_documents_with_13_gram_overlap(spark, small_dir):
    def read_ngrams(table_name, id_col):
        for row_id, text in collect_tuples(
            read_corpus_table(spark, small_dir, table_name), id_col, "text"
        ):
            words = re.findall(r"[^\W_]+", text.casefold())
            yield row_id, {
                tuple(words[pos : pos + 13]) for pos in range(len(words) - 12)
            }

    item_ngrams = dict(read_ngrams("benchmark", "item_id"))
    expected = {
        doc_id: sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams
        )
        for doc_id, doc_ngrams in read_ngrams("documents", "doc_id")
    }
    assert any(expected.values())
    result_df = queries.find_benchmark_leaks(spark, small_dir)
    assert lookup(result_df, "doc_id", "leaks.item_id") == expected
