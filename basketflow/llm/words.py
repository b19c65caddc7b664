"""Words of many texts at once: positions, counts and 64-bit hashes in NumPy.

Texts arrive as Arrow string arrays inside tasks. Their UTF-8 bytes are read as
one array, so finding and hashing words costs a few passes over bytes instead
of a Python step per word. Every separator used here is ASCII, so working on
bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text looked at together: small enough for processor caches.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_GRAM_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 5)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs lie far apart."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

# Word bytes: anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
# Word bytes: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse, modulo 2**64, for i below ``n`` at least."""
    have = _powers.get(int(base))
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for b in (int(base), pow(int(base), -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = _powers[int(base)] = (tables[0], tables[1])
    return have


def _running(values: np.ndarray, base: np.uint64) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_tables(base, len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """One 64-bit hash for each span of bytes."""
    running = _running(codes[data], _BASE)
    return mix((running[ends] - running[starts]) * _power_tables(_BASE, len(data) + 1)[1][starts])


@dataclass
class Words:
    """Words of consecutive texts of one array.

    ``row`` is the first text's index in the array, ``bounds`` the first word of
    each text (and the number of words last), ``starts`` and ``ends`` the words'
    byte positions in ``data``, ``hashes`` one 64-bit value per word. ``edges``
    holds the texts' byte bounds.
    """

    row: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    edges: np.ndarray

    def __post_init__(self) -> None:
        self._grams: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """Each word's text, counted from ``row``."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first`` up to before ``last``, element by element."""
        if self._grams is None:
            self._grams = _running(self.hashes, _GRAM_BASE)
        inverse = _power_tables(_GRAM_BASE, len(self.hashes) + 1)[1]
        length = (last - first).astype(np.uint64)
        return mix((self._grams[last] - self._grams[first]) * inverse[first] + mix(length))

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all ``k``-word windows inside one text, and their hashes."""
        first = np.arange(max(len(self.hashes) - k + 1, 0))
        if len(first):
            last_word = np.repeat(self.bounds[1:], self.counts)[:len(first)]
            first = first[first + k <= last_word]
        return first, self.spans(first, first + k)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All ``k``-word windows per text; a shorter text is one window as a whole.

        Returns the hashes, grouped by text, and the first hash of each text.
        """
        counts = self.counts
        n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(n)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], n)
        return self.spans(first, first + np.repeat(np.minimum(counts, k), n)), bounds


def string_parts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's byte bounds; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), edges


def scan_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of every text, a block of texts at a time; a long text is its own block."""
    if not len(texts):
        return
    data, edges = string_parts(texts)
    codes = _LOWER_CODES if lower else _BYTE_CODES
    row = 0
    while row < len(edges) - 1:
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + BLOCK_BYTES, side="right")) - 1)
        own = edges[row:end + 1] - edges[row]
        part = data[edges[row]:edges[end]]
        inside = word_bytes[part]
        before = np.zeros(len(part) + 1, dtype=bool)
        before[1:] = inside
        before[own] = False
        after = np.zeros(len(part) + 1, dtype=bool)
        after[:-1] = inside
        after[own] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield Words(row, np.searchsorted(starts, own), starts, ends, span_hashes(part, starts, ends, codes), part, own)
        row = end
