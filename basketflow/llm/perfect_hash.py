"""A minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n - 1.

Keys are hashed into a row of bits; those that meet no other key set their bit,
the rest go on to the next, smaller row. A key's number is the count of bits set
before its own, so finding it takes about two steps however many keys there
are. It takes about four bits a key and doesn't hold the keys: what is not one
of them can get a number too, so a fingerprint has to be compared.
"""

from __future__ import annotations

import numpy as np

from basketflow.llm.words import mix

# Bits of a row for each key that it takes.
_ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """``sizes`` are the bits of each row, ``words`` all rows' bits, 64 at a time."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self._first = np.concatenate([[0], np.cumsum(sizes)])
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are unsigned 64-bit integers, none of them twice."""
        sizes, rows, left = [], [], keys
        while len(left):
            size = -(-_ROOM * len(left) // 64) * 64
            at = _places(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            rows.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([*rows, np.zeros(0, "<u8")]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where there surely is none."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self._first[level] + _places(keys[left], level, int(size))
            word, bit = self.words[at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = self._before[at[hit] // 64] + below[hit]
            left = left[~hit]
        return found
