"""Case folding, tokenization and word hashing for batches of texts, using flat NumPy arrays."""

import sys

import numpy as np
import pyarrow as pa

from tillkeeper.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets

PADDING = "   "

_CHARACTERS = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
IS_LETTER = np.strings.isalpha(_CHARACTERS)
IS_ALPHANUMERIC = np.strings.isalnum(_CHARACTERS)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_casefolded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, case-folded code points of all texts and the text offsets.

    Each text is wrapped in `PADDING`. Nulls are treated as empty strings.
    """
    padded = [PADDING + (text or "").casefold() + PADDING for text in texts.to_pylist()]
    return to_code_points("".join(padded)), sizes_to_offsets(
        [len(text) for text in padded]
    )


class TokenizedTexts:
    """A batch of texts tokenized into case-folded alphanumeric words.

    `offsets` delimits the words of each text, and `rows` maps each word to its text's row index.
    """

    def __init__(self, texts: pa.Array):
        code_points, text_offsets = to_casefolded_code_points(texts)
        is_word_char = IS_ALPHANUMERIC.take(code_points)
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self._before = boundaries[::2]
        self._last = boundaries[1::2]
        self.offsets = np.searchsorted(self._before, text_offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

        # Prefix sums of a polynomial rolling hash give any substring's hash in O(1).
        powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(code_points)))
        self._sums = np.cumsum(np.multiply(powers, code_points, out=powers), out=powers)
        self._unshift = np.cumprod(np.broadcast_to(_GOLDEN_INVERSE, len(code_points)))[
            self._before
        ]

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_chars` characters."""
        last_idx = (
            np.minimum(self._last, self._before + max_chars)
            if max_chars
            else self._last
        )
        return mix64((self._sums[last_idx] - self._sums[self._before]) * self._unshift)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.rows)) - self.offsets[self.rows]


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into hashes of `size`-word n-grams, indexed by start position."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, size):
        ngrams = ngrams * GOLDEN_GAMMA + hashes[offset : offset + count]
    return ngrams
