"""A BM25 inverted index that finds all items above a threshold using block-max WAND.

Posting lists are split at shared item id boundaries into a hierarchy of blocks, each storing its
maximum score (Ding and Suel, 2011; Dimopoulos et al., 2013). A query prunes every block whose
maxima cannot reach the threshold and advances WAND cursors through the rest (Broder et al., 2003).
Each step is vectorized across thousands of queries.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tillkeeper.llm.arrays import concat_ranges, run_starts

K1, B = 1.2, 0.75
BLOCK_SIZE = 8
BLOCKS_PER_STEP = 2**18

# Scores are normalized by their item's threshold. This match cutoff allows for rounding error.
_REACHED = 1 - 1e-6


class _BlockLevel(NamedTuple):
    """One level of blocks: position in the parent block, max normalized score, and child offsets."""

    place: np.ndarray
    highest: np.ndarray
    children: np.ndarray


class Bm25Index:
    """An index of non-empty items, given as a flat array of word hashes with item offsets.

    `window_sizes` gives a word count per item. The item's threshold is the minimum score over its
    sliding windows of that size, so a query containing any such window is guaranteed to match.
    """

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, window_sizes: np.ndarray
    ):
        lengths = np.diff(offsets)
        self.n_items = len(lengths)
        vocabulary, word_terms = np.unique(hashes, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)
        self.postings, word_postings, term_freq = np.unique(
            word_terms * self.n_items + np.repeat(np.arange(self.n_items), lengths),
            return_inverse=True,
            return_counts=True,
        )
        terms, self.items = np.divmod(self.postings, self.n_items)

        doc_freq = np.bincount(terms)[terms]
        idf = np.log1p((self.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self.items] / lengths.mean())
        scores = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self.thresholds = _min_run_scores(word_postings, scores, offsets, window_sizes)
        self.shares = scores / self.thresholds[self.items]

        self.levels: list[_BlockLevel] = []
        width, child_starts = 1, np.arange(len(terms))
        while not self.levels or width < self.n_items:
            width *= BLOCK_SIZE
            starts = run_starts(terms, self.items // width)
            position_in_parent = self.items[starts] // width % BLOCK_SIZE
            child_offsets = np.append(
                np.searchsorted(child_starts, starts), len(child_starts)
            )
            block_max = np.maximum.reduceat(self.shares, starts)
            self.levels.insert(
                0, _BlockLevel(position_in_parent, block_max, child_offsets)
            )
            child_starts = starts

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        return self.vocabulary.get_indexer(hashes)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> list[np.ndarray]:
        """Return each match's query, item and score for distinct query-term pairs sorted by query."""
        batch_size = max(1, BLOCKS_PER_STEP * BLOCK_SIZE // self.n_items)
        splits = np.searchsorted(
            queries, np.arange(batch_size, queries.max(initial=0) + 1, batch_size)
        )
        matches = [(queries[:0], queries[:0], np.zeros(0))]
        for batch_queries, batch_terms in zip(
            np.split(queries, splits), np.split(terms, splits)
        ):
            matches += self._walk(
                *self._live_blocks(
                    batch_queries, batch_queries % batch_size, batch_terms
                )
            )
        return [np.concatenate(column) for column in zip(*matches)]

    def _live_blocks(
        self, queries: np.ndarray, group_ids: np.ndarray, blocks: np.ndarray
    ) -> tuple:
        """Return a cursor for each term of each (query, block) group that could contain a match."""
        for level in self.levels:
            block_max = level.highest[blocks]
            group_ids = group_ids * BLOCK_SIZE + level.place[blocks]
            is_candidate = np.bincount(group_ids, block_max) >= _REACHED
            candidates = np.flatnonzero(is_candidate[group_ids])
            queries = queries[candidates]
            group_ids = np.cumsum(is_candidate)[group_ids[candidates]]
            blocks = blocks[candidates]
            starts = level.children[blocks]
            stops = level.children[blocks + 1]
            if level is not self.levels[-1]:
                sizes = stops - starts
                queries = queries.repeat(sizes)
                group_ids = group_ids.repeat(sizes)
                blocks = concat_ranges(starts, sizes)
        return np.array([queries, group_ids, starts, stops]), block_max[candidates]

    def _walk(self, cursors: np.ndarray, highest: np.ndarray):
        """Advance each group's cursors pivot by pivot, yielding pivots that reach their threshold."""
        while len(highest):
            order = np.argsort(
                cursors[1] * self.n_items + self.items[cursors[2]], kind="stable"
            )
            (queries, group_ids, positions, stops), highest = (
                cursors[:, order],
                highest[order],
            )
            group_starts = run_starts(group_ids)
            sizes = np.diff(group_starts, append=len(group_ids))

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            upper_bound = np.cumsum(highest)
            upper_bound -= np.repeat(
                upper_bound[group_starts] - highest[group_starts], sizes
            )
            candidates = np.where(
                upper_bound >= _REACHED, self.items[positions], self.n_items
            )
            pivots = np.minimum.reduceat(candidates, group_starts)

            pivot_postings = (
                self.postings[positions]
                - self.items[positions]
                + np.repeat(pivots, sizes)
            )
            positions = np.maximum(
                positions, np.searchsorted(self.postings, pivot_postings)
            )
            on_pivot = (positions < stops) & (
                self.postings.take(positions, mode="clip") == pivot_postings
            )
            normalized_scores = np.add.reduceat(
                self.shares.take(positions, mode="clip") * on_pivot, group_starts
            )
            hits = np.flatnonzero(normalized_scores >= _REACHED)
            yield queries[group_starts[hits]], pivots[hits], normalized_scores[
                hits
            ] * self.thresholds[pivots[hits]]

            positions += on_pivot
            is_active = positions < stops
            cursors = np.array([queries, group_ids, positions, stops])[:, is_active]
            highest = highest[is_active]


def _min_run_scores(
    word_postings: np.ndarray,
    scores: np.ndarray,
    offsets: np.ndarray,
    window_sizes: np.ndarray,
) -> np.ndarray:
    """Return each item's minimum sliding-window score, counting each term once per window."""
    positions = np.arange(len(word_postings))
    order = np.argsort(word_postings, kind="stable")
    is_repeat = np.diff(word_postings[order]) == 0
    last_seen = np.full(len(positions), -1)
    last_seen[order[1:][is_repeat]] = order[:-1][is_repeat]

    stops, sizes = (
        np.repeat(values, np.diff(offsets)) for values in (offsets[1:], window_sizes)
    )
    totals = np.where(positions + sizes <= stops, 0.0, np.inf)
    for step in range(window_sizes.max()):
        word_idx = np.minimum(positions + step, stops - 1)
        totals += scores[word_postings[word_idx]] * (
            (step < sizes) & (last_seen[word_idx] < positions)
        )
    return np.minimum.reduceat(totals, offsets[:-1])
