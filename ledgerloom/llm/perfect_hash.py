"""A minimal perfect hash function over fixed-width keys.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys are hashed
into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into a smaller array. A
key's slot is the rank of its bit (the number of set bits before it), so the function needs under four bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS_PER_KEY = 2
# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes += word
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ hashes >> 29) * np.uint64(multiplier)
    return ((hashes >> 16) % size).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as each level's size in bits and all bit arrays packed into 64-bit ``words``."""

    level_sizes: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash that maps the ``n`` distinct rows of ``keys`` (unsigned 64-bit words) onto ``0 .. n - 1``."""
        levels = []
        while len(keys):
            size = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(
            [len(level) for level in levels],
            np.packbits(bits, bitorder="little").view("<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to -1 or to another key's slot."""
        bit_counts = np.bitwise_count(self.words).astype(np.int64)
        word_ranks = np.cumsum(bit_counts) - bit_counts
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots
