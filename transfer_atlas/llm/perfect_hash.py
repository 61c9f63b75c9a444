"""A minimal perfect hash of 128-bit keys, as a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits. A key with no collision sets its bit,
and colliding keys move on to the next level. A key's slot is its rank, the number of set bits
before its own, so n keys fill slots 0 to n - 1 using a little over three bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from transfer_atlas.llm.arrays import sizes_to_offsets, mix64


def _positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels packed into 64-bit words, with the word count per level.

    Keys are given as rows of two unsigned 64-bit integers.
    """

    bits: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for one or more distinct keys, independent of their order."""
        levels = []
        while len(keys):
            n_words = len(keys) // 32 + 1
            positions = _positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(np.uint64))
            keys = keys[~is_unique[positions]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or, more often, another key's slot."""
        rank_offsets = sizes_to_offsets(np.bitwise_count(self.bits))
        level_offsets = sizes_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words):
            positions = _positions(keys[pending], level, n_words)
            word_idx = level_offsets[level] + positions // 64
            bit = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = (self.bits[word_idx] & bit) != 0
            rank = rank_offsets[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots
