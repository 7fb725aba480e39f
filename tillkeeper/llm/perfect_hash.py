"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key.

Each level is a bitmap with a bit set for every key that hashes without a collision; colliding keys
are rehashed at the next level (Limasset et al., 2017). A key's slot is the rank of its bit.
"""

import numpy as np

from tillkeeper.llm.arrays import mix64, sizes_to_offsets

POSITIONS_PER_KEY = 2


class PerfectHash:
    """Maps n known keys, given as rows of two unsigned 64-bit halves, one-to-one onto 0 .. n-1."""

    def __init__(self, bitmap: np.ndarray, level_sizes: list[int]):
        self.bitmap = bitmap
        self.level_sizes = level_sizes
        self._ranks = sizes_to_offsets(np.bitwise_count(bitmap))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function. Keys must be distinct; their order does not matter."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (POSITIONS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.frombuffer(bits.tobytes(), "<u8"), [len(level) for level in levels]
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                offset + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.bitmap[word] << (63 - bit).astype(np.uint64)
            is_set = (prefix_bits >> 63).astype(bool)
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
