"""A minimal perfect hash function over 128-bit keys, using about four bits per key.

Each level is a bit array. Keys that hash to a slot without a collision set that bit, and colliding
keys move to the next level. A key's index is its rank, the number of set bits before its own (Limasset
et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lakeward.llm.arrays import lengths_to_offsets, mix64

_SLOTS_PER_KEY = 2


def _hash_to_slots(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    hashes = mix64(
        mix64(high.astype(np.uint64) + np.uint64(level)) ^ low.astype(np.uint64)
    )
    return (hashes % np.uint64(64 * n_words)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """``bits`` holds the concatenated levels, and ``level_words`` the size of each level in 64-bit words."""

    bits: np.ndarray
    level_words: np.ndarray

    @staticmethod
    def of(high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct keys, given as their high and low 64 bits."""
        levels = []
        while len(high):
            n_words = -(-_SLOTS_PER_KEY * len(high) // 64)
            slots = _hash_to_slots(high, low, len(levels), n_words)
            is_unique = np.bincount(slots, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[slots]]
            low = low[~is_unique[slots]]
        return PerfectHash(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            np.array(list(map(len, levels)), np.int64),
        )

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's index. The n known keys map to 0..n-1; an unknown key maps to any of these, or to -1."""
        indices = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words.tolist())
        ):
            slots = _hash_to_slots(high[pending], low[pending], level, n_words)
            word_idx = offset + (slots >> 6)
            bit_mask = np.uint64(1) << (slots & 63).astype(np.uint64)
            found = (self.bits[word_idx] & bit_mask) != 0
            ranks = self._bits_before[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit_mask - np.uint64(1))
            )
            indices[pending[found]] = ranks[found]
            pending = pending[~found]
        return indices
