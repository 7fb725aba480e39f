"""Detect benchmark contamination in training documents.

Each document is split into overlapping passages. Every passage that shares a word n-gram with
the benchmark is used to query a BM25 index of the benchmark items. The retrieved candidates are
then compared with the full document word by word.
Words are sequences of letters and digits, so matching ignores case, whitespace and punctuation.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    sorted_distinct,
)
from tillkeeper.llm.batches import annotate
from tillkeeper.llm.bm25 import Bm25Index
from tillkeeper.llm.words import TokenizedTexts, gram_hashes
from tillkeeper.sources.scratch import materialize

EXCERPT_WORDS = 13
NGRAM_WORDS = 5
MIN_OVERLAP = 0.6
PASSAGE_STRIDE = 20
MAX_INDEX_BYTES = 4 * 2**20

_LEAKS_TYPE = (
    "array<struct<item_id long, bm25 double, question_overlap double, answer_overlap double, "
    "has_excerpt boolean>>"
)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) benchmark rows into (item_id, question, answer).

    The answer is the text after the last "Answer:", falling back to the last sentence. An
    unmarked single-sentence item becomes a question with an empty answer.
    """
    text = F.coalesce("text", F.lit(""))
    marker_re = r"(?is)^(.*)\banswer\s*:(.*)"
    sentence_re = r"(?s)^(.*[.?!]\s)(.*[\p{L}\p{N}].*)"

    def extract(group: int, default):
        return (
            F.when(text.rlike(marker_re), F.regexp_extract(text, marker_re, group))
            .when(text.rlike(sentence_re), F.regexp_extract(text, sentence_re, group))
            .otherwise(default)
        )

    return benchmark.select(
        "item_id", extract(1, text).alias("question"), extract(2, "").alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    excerpt_words: int = EXCERPT_WORDS,
    min_overlap: float = MIN_OVERLAP,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find leaked (item_id, question, answer) benchmark items in each document.

    Returns the `keep` columns plus `contaminated` and `leaks`.

    An item is leaked if the document contains `excerpt_words` consecutive words of it, or if
    shared 5-grams cover at least `min_overlap` of both its question and its answer. A question or
    answer under five words is treated as a single n-gram. Retrieval finds every item that meets
    this rule, regardless of document length or the distance between matches. Documents are never
    shuffled; they are scanned once per `max_index_bytes` of benchmark text.

    Null or empty documents are not contaminated. A null or empty question or answer counts as
    fully covered. Items under five words are skipped because they would match by chance. Items are
    deduplicated, while duplicate documents and null ids each produce a row. An empty benchmark
    flags nothing, an empty `docs` returns no rows, and columns outside `keep` are ignored.
    """
    if excerpt_words < NGRAM_WORDS or not 0 < min_overlap <= 1:
        raise ValueError(
            f"excerpt_words must be at least {NGRAM_WORDS}, and min_overlap a share"
        )
    text_cols = (F.make_valid_utf8(name).alias(name) for name in ("question", "answer"))
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")) + 8)
    ).first()[0]
    n_shards = math.ceil((n_bytes or 0) / max_index_bytes)

    keep = [name for name in keep if name not in ("contaminated", "leaks")]
    input_cols = list(dict.fromkeys([*keep, "text"]))
    df = docs.select(*input_cols, F.array().cast(_LEAKS_TYPE).alias("leaks"))
    for shard_id in range(n_shards):
        shard_df = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id
        )
        finder = _LeakFinder(shard_df.toArrow(), excerpt_words, min_overlap)
        is_last = shard_id == n_shards - 1
        passthrough_cols = keep if is_last else input_cols
        df = annotate(
            df, finder, f"more_leaks {_LEAKS_TYPE}", [*passthrough_cols, "leaks"]
        )
        df = df.select(
            *passthrough_cols, F.concat("leaks", "more_leaks").alias("leaks")
        )
        df = df if is_last else materialize(df)
    is_contaminated = (F.size("leaks") > 0).alias("contaminated")
    return df.select(*keep, is_contaminated, F.sort_array("leaks").alias("leaks"))


class _LeakFinder:
    """Callable that indexes one benchmark shard and lists the leaks of each text in a chunk."""

    def __init__(self, items: pa.Table, excerpt_words: int, min_overlap: float):
        self.excerpt_words = excerpt_words
        self.min_overlap = min_overlap
        rows = items.to_pylist()
        parts = TokenizedTexts(
            pa.array([row[part] for row in rows for part in ("question", "answer")])
        )
        part_sizes = np.diff(parts.offsets).reshape(-1, 2)
        usable = part_sizes.sum(axis=1) >= NGRAM_WORDS
        self.item_ids = [
            row["item_id"] for row, is_usable in zip(rows, usable) if is_usable
        ]
        self.question_sizes = part_sizes[usable, 0]
        self.hashes = parts.hashes()[usable[parts.rows // 2]]
        self.offsets = sizes_to_offsets(part_sizes[usable].sum(axis=1))
        # Matches can be scattered, so a passage is only guaranteed to contain one n-gram of a leak.
        # n is five, or the longer of the question and answer lengths if both are under five words.
        ngram_sizes = part_sizes[usable].max(axis=1).clip(max=NGRAM_WORDS)
        ngrams = list(
            map(gram_hashes, np.split(self.hashes, self.offsets[1:-1]), ngram_sizes)
        )
        self.runs = np.concatenate([self.hashes[:0], *ngrams])
        self.run_offsets = sizes_to_offsets(np.diff(self.offsets) - ngram_sizes + 1)
        self.known_runs = pd.Index(self.runs).unique()
        self.run_sizes = np.unique(ngram_sizes)
        self.index = (
            Bm25Index(self.hashes, self.offsets, ngram_sizes) if usable.any() else None
        )

    def __call__(self, chunk: pa.RecordBatch) -> list[list]:
        leaks: list[list] = [[] for _ in range(len(chunk))]
        if self.index is None:
            return [leaks]
        words = TokenizedTexts(chunk["text"])
        hashes = words.hashes()
        starts, ngrams = self._shared_runs(hashes)
        rows, items, scores = self._retrieve(words, hashes, starts)
        for hit in self._sharing_a_run(ngrams, words.rows[starts], rows, items):
            doc_hashes = hashes[words.offsets[rows[hit]] : words.offsets[rows[hit] + 1]]
            question_overlap, answer_overlap, has_excerpt = self._compare(
                doc_hashes, items[hit]
            )
            if has_excerpt or min(question_overlap, answer_overlap) >= self.min_overlap:
                item_id = self.item_ids[items[hit]]
                score = round(scores[hit], 6)
                leaks[rows[hit]].append(
                    (item_id, score, question_overlap, answer_overlap, has_excerpt)
                )
        return [leaks]

    def _shared_runs(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the start positions and hashes of n-grams that also occur in a benchmark item."""
        matches = []
        for size in self.run_sizes:
            ngrams = gram_hashes(hashes, size)
            starts = np.flatnonzero(self.known_runs.get_indexer(ngrams) >= 0)
            matches.append((starts, ngrams[starts]))
        return [np.concatenate(column) for column in zip(*matches)]

    def _retrieve(
        self, words: TokenizedTexts, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Query the index with every passage that contains a position in `starts`.

        Returns the row index, item index and best BM25 score of each (document, item) pair.
        """
        overlap = self.excerpt_words - 1
        stride = max(PASSAGE_STRIDE, overlap)
        passage_offsets = sizes_to_offsets(-(-np.diff(words.offsets) // stride))
        passages, positions = np.divmod(words.positions(), stride)
        in_previous = (passages > 0) & (positions < overlap)
        passages += passage_offsets[words.rows]
        is_query = np.zeros(passage_offsets[-1], bool)
        is_query[passages[starts]] = is_query[
            passages[starts] - in_previous[starts]
        ] = True

        terms = self.index.terms_of(hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        pairs = passages[in_vocab] << 32 | terms[in_vocab]
        pairs = np.concatenate([pairs, pairs[in_previous[in_vocab]] - 2**32])
        pairs = sorted_distinct(pairs[is_query[pairs >> 32]])
        queries, items, scores = self.index.search(pairs >> 32, pairs & (2**32 - 1))

        rows = np.searchsorted(passage_offsets, queries, "right") - 1
        order = np.lexsort((-scores, items, rows))
        best = order[run_starts(rows[order], items[order])]
        return rows[best], items[best], scores[best]

    def _sharing_a_run(
        self,
        ngrams: np.ndarray,
        ngram_rows: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of (document, item) pairs sharing an n-gram; only these can leak."""
        sizes = np.diff(self.run_offsets)[items]
        hits = np.repeat(np.arange(len(items)), sizes)
        item_ngrams = self.runs[concat_ranges(self.run_offsets[items], sizes)]
        item_keys = item_ngrams * GOLDEN_GAMMA + rows[hits].view(np.uint64)
        doc_keys = ngrams * GOLDEN_GAMMA + ngram_rows.view(np.uint64)
        return sorted_distinct(hits[_isin_sorted(item_keys, doc_keys)])

    def _compare(self, doc_hashes: np.ndarray, item: int) -> tuple[float, float, bool]:
        """Return (question_overlap, answer_overlap, has_excerpt) for a document and an item."""
        item_hashes = self.hashes[self.offsets[item] : self.offsets[item + 1]]
        question, answer = np.split(item_hashes, [self.question_sizes[item]])
        has_excerpt = bool(
            _match_ngrams(item_hashes, doc_hashes, self.excerpt_words).any()
        )
        return (
            _overlap_ratio(question, doc_hashes),
            _overlap_ratio(answer, doc_hashes),
            has_excerpt,
        )


def _match_ngrams(
    part_hashes: np.ndarray, doc_hashes: np.ndarray, n: int
) -> np.ndarray:
    return _isin_sorted(gram_hashes(part_hashes, n), gram_hashes(doc_hashes, n))


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.searchsorted(values, "right") > lookup.searchsorted(values)


def _overlap_ratio(part_hashes: np.ndarray, doc_hashes: np.ndarray) -> float:
    """Return the fraction of a question's or answer's words covered by n-grams in the document.

    A part shorter than `NGRAM_WORDS` is treated as a single n-gram.
    """
    if not len(part_hashes):
        return 1.0
    n = min(NGRAM_WORDS, len(part_hashes))
    return float(
        np.convolve(_match_ngrams(part_hashes, doc_hashes, n), np.ones(n, bool)).mean()
    )
