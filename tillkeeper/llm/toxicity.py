"""Toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, stems, bigrams and skip-grams. Each is scaled by its log-count ratio
between toxic and clean texts (Wang and Manning, 2012), so a few toxic terms are not diluted in a
long text. Per-coordinate learning rates let rare features train as fast as common ones, and L1
regularization keeps the weights sparse.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.arrays import GOLDEN_GAMMA, sorted_distinct
from tillkeeper.llm.batches import annotate, batch_builder, iter_text_chunks, valid_text
from tillkeeper.llm.corpus import balanced_sample
from tillkeeper.llm.words import TokenizedTexts

BUCKET_BITS = 30
MAX_WEIGHTS = 2**20
# Prefix lengths for truncation stemming, which groups inflected forms in any language.
STEM_CHARS = (5, 7)
# Number of words skipped within a pair: 0 for bigrams, 1 or 2 for skip-grams.
SKIP_GRAM_GAPS = (0, 1, 2)
MIN_EXAMPLES_PER_FEATURE = 3
SMOOTHING = 10.0

# Bucket reserved for the bias feature, which is active for every text.
_BIAS_BUCKET = 2**BUCKET_BITS


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is alpha / (beta + gradient norm)."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 8

    def fit(
        self, examples: Sequence, labels: Sequence[int], feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit and return one weight per feature.

        Each example lists its active features as indices into the shared `feature_values`.
        """
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                active = examples[row]
                x = feature_values[active]
                z_active = z[active]
                n_active = n[active]
                weights = self._weights(z_active, n_active)
                gradient = (_sigmoid((weights * x).sum()) - labels[row]) * x
                n[active] = n_updated = n_active + gradient**2
                sigma = (np.sqrt(n_updated) - np.sqrt(n_active)) / self.alpha
                z[active] = z_active + gradient - sigma * weights
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse log-odds weights indexed by hash bucket. Missing buckets have zero weight."""

    weights: pd.Series

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indexed_features = (
            (rows, self.weights.index.get_indexer(buckets))
            for rows, buckets in _extract_features(texts)
        )
        rows, weight_indices = _distinct_pairs(
            (rows[idx >= 0], idx[idx >= 0]) for rows, idx in indexed_features
        )
        return _sigmoid(
            np.bincount(rows, self.weights.to_numpy()[weight_indices], len(texts))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    optimizer: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on a class-balanced sample of at most `max_documents` (doc_id, toxic) labels.

    Labels are sampled first and then broadcast to avoid shuffling the corpus. A single task fits
    the model and returns only the bias and nonzero weights. Null ids, null texts and labels other
    than 0 or 1 are skipped, and rows are deduplicated. With no training examples, all scores are 0.
    """
    build_batch = batch_builder("bucket long, weight double")

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = [], []
        for chunk in iter_text_chunks(batches):
            rows, buckets = _distinct_pairs(_extract_features(chunk["text"]))
            examples += np.split(
                buckets.astype(np.int32), rows.searchsorted(range(1, len(chunk)))
            )
            targets += chunk["toxic"].to_pylist()
        if examples:
            buckets, feature_values = _reindex_features(examples, targets)
            weights = optimizer.fit(examples, targets, feature_values) * feature_values
            keep_mask = (weights != 0) | (buckets == _BIAS_BUCKET)
            yield build_batch(buckets[keep_mask], weights[keep_mask])

    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sampled_labels = balanced_sample(valid_labels, "toxic", "doc_id", max_documents)
    train_df = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", valid_text())
        .distinct()
        .orderBy(F.hash("text"), "toxic", "text")
        .limit(max_documents)
    )
    weights_df = train_df.coalesce(1).mapInArrow(
        fit_partition, "bucket long, weight double"
    )
    table = weights_df.limit(MAX_WEIGHTS + 1).toArrow()
    if len(table) > MAX_WEIGHTS:
        raise ValueError(
            f"more than {MAX_WEIGHTS} weights are left; raise the L1 penalty"
        )
    weights = dict(zip(*table.to_pydict().values()))
    return ToxicityModel(pd.Series(weights or {_BIAS_BUCKET: -np.inf}))


def score(
    docs: DataFrame, model: ToxicityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each full `text` independently, returning `keep_cols`, `score` and `predicted`.

    `score` is in [0, 1], and `predicted` is 1 when `score` >= 0.5. Null or empty text is scored as
    having no known features. Duplicate rows and rows with null ids are preserved. Empty input
    returns no rows, and extra columns not in `keep_cols` are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        scores = model.scores(batch["text"])
        return scores, (scores >= 0.5).astype(np.int32)

    return annotate(docs, score_batch, "score double, predicted int", keep_cols)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hash buckets) for all feature occurrences, one feature type at a time."""

    def to_buckets(feature_hashes: np.ndarray) -> np.ndarray:
        return (feature_hashes >> (64 - BUCKET_BITS)).view(np.int64)

    words = TokenizedTexts(texts)
    hashes = words.hashes()
    yield np.arange(len(texts)), np.full(len(texts), _BIAS_BUCKET)
    yield words.rows, to_buckets(hashes)
    for length in STEM_CHARS:
        yield words.rows, to_buckets(words.hashes(length))
    for gap in SKIP_GRAM_GAPS:
        pair_starts = np.flatnonzero(words.rows[gap + 1 :] == words.rows[: -gap - 1])
        pair_hashes = (hashes[pair_starts] + gap) * GOLDEN_GAMMA + hashes[
            pair_starts + gap + 1
        ]
        yield words.rows[pair_starts], to_buckets(pair_hashes)


def _distinct_pairs(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    packed = sorted_distinct(
        np.concatenate([rows << 32 | feature_ids for rows, feature_ids in parts])
    )
    return packed >> 32, packed & (2**32 - 1)


def _reindex_features(
    examples: list[np.ndarray], labels: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Drop rare buckets and remap `examples` in place to contiguous feature indices.

    Return the retained buckets (bias last) and their feature values: the smoothed log-count
    ratio, or 1 for the bias.
    """
    all_buckets = np.concatenate(examples)
    all_buckets.sort()
    lag = MIN_EXAMPLES_PER_FEATURE - 1
    buckets = pd.Index(
        sorted_distinct(
            np.append(
                all_buckets[lag:][all_buckets[lag:] == all_buckets[:-lag]], _BIAS_BUCKET
            )
        )
    )
    counts = np.zeros((2, len(buckets)))
    for row, label in enumerate(labels):
        indices = buckets.get_indexer(examples[row])
        examples[row] = indices[indices >= 0]
        counts[label, examples[row]] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_clean, log_toxic = np.log(counts * totals.sum() / totals + SMOOTHING)
    return buckets.to_numpy(), np.append((log_toxic - log_clean)[:-1], 1.0)


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
