"""Two-stage language identification: predict the family, then the language within it.

Texts are represented as profiles of hashed character n-grams. One-vs-rest linear SVMs select the
family. One-vs-one SVMs then vote on the language within that family, so each classifier can focus
on the features that distinguish two closely related languages.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillkeeper.llm.batches import annotate, batch_builder, iter_text_chunks, valid_text
from tillkeeper.llm.corpus import balanced_sample
from tillkeeper.llm.words import IS_LETTER, PADDING, to_casefolded_code_points

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

BUCKET_BITS = 14
N_BUCKETS = 2**BUCKET_BITS
# Padding prevents n-grams from spanning adjacent texts.
MAX_NGRAM_CHARS = len(PADDING) + 1
EPOCHS = 8
SVM_COST = 2.0
# A text exactly on an SVM's margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

_CHUNK_LIMITS = {"max_bytes": 2**16, "max_rows": 32}
_WINDOW_CHARS = 2**17
_FITTED_SCHEMA = "languages array<string>, weights binary"

# A sparse n-gram profile: (bucket indices, values).
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages, with one row of SVM weights per language pair."""

    languages: tuple[str, ...]
    pair_weights: np.ndarray

    def vote(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its lowest pairwise confidence."""
        n_languages = len(self.languages)
        first, second = np.triu_indices(n_languages, 1)
        pairwise = np.ones((len(profiles), n_languages, n_languages))
        pairwise[:, first, second] = _confidence(_margins(profiles, self.pair_weights))
        pairwise[:, second, first] = 1 - pairwise[:, first, second]
        min_confidence = pairwise.min(axis=2)
        winners = ((pairwise > 0.5).sum(axis=2) + min_confidence / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[winners],
            min_confidence[np.arange(len(pairwise)), winners],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, with one row of one-vs-rest SVM weights per family."""

    families: tuple[LanguageFamily, ...]
    family_weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the product of its family and language confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        profiles = _ngram_profiles(texts)
        odds = np.exp(CONFIDENCE_SLOPE / 2 * _margins(profiles, self.family_weights))
        predicted_family = np.where(profiles.any(axis=1), odds.argmax(axis=1), -1)
        for i, family in enumerate(self.families):
            if (mask := predicted_family == i).any():
                languages[mask], language_confidence = family.vote(profiles[mask])
                scores[mask] = (
                    language_confidence * odds[mask, i] / odds[mask].sum(axis=1)
                )
        return languages, scores


def train(
    docs: DataFrame,
    max_documents: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `max_documents` rows, balanced by language.

    Rows with a null in either column are skipped, and duplicates count once. Each document yields
    two examples, its full text and a snippet from the middle, so the model also handles short
    texts. Training runs in a single task that returns only the weights.
    """
    build_batch = batch_builder(_FITTED_SCHEMA)
    family_by_code = {code: name for name, codes in families.items() for code in codes}

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled = [
            pair
            for chunk in iter_text_chunks(batches, **_CHUNK_LIMITS)
            for pair in _iter_training_examples(chunk)
        ]
        labels = np.array([code for code, _ in labelled])
        examples = [row for _, row in labelled]
        codes_by_family: dict[str, list[str]] = {}
        for code in np.unique(labels).tolist():
            codes_by_family.setdefault(family_by_code.get(code, code), []).append(code)
        for codes in codes_by_family.values():
            targets = [np.where(np.isin(labels, codes), 1.0, -1.0)]
            targets += [
                1.0 * (labels == a) - (labels == b) for a, b in combinations(codes, 2)
            ]
            weights = np.array([_fit_linear_svm(examples, y) for y in targets], "<f4")
            yield build_batch([codes], [weights.tobytes()])

    sample = balanced_sample(docs, "lang", "text", max_documents).select(
        "lang", valid_text()
    )
    fitted = {
        tuple(codes): np.frombuffer(weights, "<f4").reshape(-1, N_BUCKETS)
        for codes, weights in sorted(
            sample.coalesce(1).mapInArrow(fit, _FITTED_SCHEMA).collect()
        )
    }
    return LanguageModel(
        tuple(LanguageFamily(codes, weights[1:]) for codes, weights in fitted.items()),
        np.array([weights[0] for weights in fitted.values()]),
    )


def identify(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language using only its full `text`.

    Returns the `keep` columns plus `lang_pred` and a `score` between 0 and 1.

    Texts that are null, empty or contain no letters get `und` with score 0, as do all texts if the
    model is empty. Ties are broken alphabetically. Duplicate rows and null ids each produce a row,
    empty input returns no rows, and columns outside `keep` are ignored.
    """
    schema = "lang_pred string, score double"
    return annotate(
        docs, lambda chunk: model.predict(chunk["text"]), schema, keep, **_CHUNK_LIMITS
    )


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative n-gram bucket frequencies."""
    code_points, offsets = to_casefolded_code_points(texts)
    letters = code_points * IS_LETTER.take(code_points)
    row_base = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )
    counts = np.zeros((len(texts), N_BUCKETS), np.float32)
    for start in range(0, len(letters) - len(PADDING), _WINDOW_CHARS):
        window = slice(start, start + _WINDOW_CHARS + len(PADDING))
        indices = _ngram_flat_indices(letters[window], row_base[window])
        counts += np.bincount(indices, minlength=counts.size).reshape(counts.shape)
    # Discard n-grams with no letters, which hash to the first buckets.
    counts[:, :MAX_NGRAM_CHARS] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _ngram_flat_indices(letters: np.ndarray, row_base: np.ndarray) -> np.ndarray:
    """Return the flattened (text, bucket) index of each n-gram.

    N-grams starting in the last `len(PADDING)` positions are excluded.
    """
    count = len(letters) - len(PADDING)
    hashes = np.zeros(count, np.uint32)
    indices = np.empty((MAX_NGRAM_CHARS, count), np.intp)
    for offset in range(MAX_NGRAM_CHARS):
        hashes = (hashes + letters[offset : offset + count]) * np.uint32(0x9E3779B1)
        indices[offset] = ((hashes >> (32 - BUCKET_BITS)) ^ offset) | row_base[:count]
    return indices.ravel()


def _iter_training_examples(chunk: pa.RecordBatch) -> Iterator[tuple[str, Example]]:
    """Yield (language, profile) for each text and for a 1-8 word snippet from its middle."""
    for row in chunk.to_pylist():
        words = row["text"].split()
        middle = len(words) // 2
        snippet = " ".join(words[middle : middle + 1 + len(words) % 8])
        for profile in _ngram_profiles(pa.array([row["text"], snippet])):
            buckets = np.flatnonzero(profile > 0).astype(np.int16)
            yield row["lang"], (buckets, profile[buckets])


def _fit_linear_svm(examples: Sequence[Example], targets: np.ndarray) -> np.ndarray:
    """Fit a linear SVM on targets of 1 and -1, skipping examples whose target is 0.

    Uses dual coordinate descent for the squared hinge loss (Hsieh et al., 2008).
    """
    weights = np.zeros(N_BUCKETS)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(np.flatnonzero(targets)):
            buckets, values = examples[row]
            gradient = (
                targets[row] * (weights[buckets] * values).sum()
                - 1
                + ridge * duals[row]
            )
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights[buckets] += step * targets[row] * values
    return weights


def _margins(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum sums each row in the same order regardless of chunking.
    return np.einsum("tb,mb->tm", profiles, weights).astype(np.float64)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-CONFIDENCE_SLOPE * margins))
