"""Token ids of many texts at once.

The same words come up again and again, and a byte-level tokenizer always
starts a new piece where white space follows other text, or a punctuation mark
a letter. Texts are cut there,
every distinct piece is encoded once, and the ids are put together with NumPy.
The result is what encoding whole texts gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketflow.llm.words import span_hashes, string_parts

# Slots for pieces that a worker remembers, as a power of two; ids kept for them,
# and bytes encoded in one call.
_SLOT_BITS = 21
_REMEMBERED_IDS = 1 << 23
_CALL_BYTES = 1 << 16
# Bytes of texts, and pieces of them, that are looked at together.
_BLOCK_BYTES = 1 << 21
_BLOCK_PIECES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
# First bytes of two-byte characters, none of which is white space.
_TWO_BYTES = np.zeros(256, dtype=bool)
_TWO_BYTES[0xC3:0xE0] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# Marks that end a run of letters and are in no special token.
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?")] = True


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _ends_visibly(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether what ends before each position surely ends without white space."""
    return _VISIBLE[data[ends - 1]] | (_TWO_BYTES[data[ends - 2]] & (ends > 1))


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._sizes = np.zeros(self.largest_id + 1, dtype=np.int64)
        # A byte-level vocabulary writes each byte as one character.
        self._sizes[list(vocabulary.values())] = [len(piece) for piece in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self._at, self._n = (np.zeros(1 << _SLOT_BITS, dtype=np.int32) for _ in range(2))
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._used = 0

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple:
        """Encode pieces; returns where their ids are kept and how many there are.

        Pieces that start with white space and end with something else are
        encoded side by side; the first and last ones of texts can need a call
        of their own.
        """
        alone = ~(_SPACE[data[starts]] & _ends_visibly(data, ends))
        order = np.argsort(alone, kind="stable")
        starts, ends = starts[order], ends[order]
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        joined = data[_ranges(starts, ends - starts)].tobytes()
        together = len(starts) - np.count_nonzero(alone)
        cuts, at = [0], 0
        while at < together:
            at = min(max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CALL_BYTES)) - 1), together)
            cuts.append(at)
        cuts = [*cuts, *range(together + 1, len(starts) + 1)]
        calls = [joined[bounds[i]:bounds[j]].decode() for i, j in zip(cuts, cuts[1:])]
        new = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in
                              self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)])
        cuts = np.searchsorted(np.concatenate([[0], np.cumsum(self._sizes[new])]), bounds)
        if self._used + len(new) > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(len(self._ids) + len(new), np.uint32)])
        self._ids[self._used:self._used + len(new)] = new
        at, n = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at[order], n[order] = cuts[:-1] + self._used, np.diff(cuts)
        self._used += len(new)
        slots, own = np.unique(_slots(keys), return_index=True)
        self._keys[slots], self._at[slots], self._n[slots] = keys[own], at[own], n[own]
        return at, n

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, one after the other, and the bounds of each text's ids.

        Comes in blocks of consecutive texts; a long text is a block of its own.
        """
        data, edges = string_parts(texts)
        row = 0
        while row < len(edges) - 1:
            end = max(row + 1, int(np.searchsorted(edges, edges[row] + _BLOCK_BYTES, side="right")) - 1)
            yield self._encode_block(data[edges[row]:edges[end]], edges[row:end + 1] - edges[row])
            row = end

    def _encode_block(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(edges), np.int64)
        spaces = np.flatnonzero(_SPACE[data[1:]]) + 1
        cut = np.zeros(len(data), dtype=bool)
        cut[spaces[_ends_visibly(data, spaces)]] = True
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        parts = [self._piece_ids(data[starts[i]:ends[min(i + _BLOCK_PIECES, len(ends)) - 1]],
                                 starts[i:i + _BLOCK_PIECES] - starts[i], ends[i:i + _BLOCK_PIECES] - starts[i])
                 for i in range(0, len(starts), _BLOCK_PIECES)]
        ids, n = (np.concatenate(x) for x in zip(*parts))
        return ids, np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, edges)]

    def _piece_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive pieces, and how many each one has."""
        hashes = span_hashes(data, starts, ends)
        if self._used > _REMEMBERED_IDS:
            self._forget()
        slots = _slots(hashes)
        at, n = self._at[slots].astype(np.int64), self._n[slots].astype(np.int64)
        unknown = np.flatnonzero(self._keys[slots] != hashes)
        if len(unknown):
            keys, first, piece = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            first = unknown[first]
            learnt = self._learn(data, starts[first], ends[first], keys)
            at[unknown], n[unknown] = (x[piece] for x in learnt)
        return self._ids[_ranges(at, n)], n


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept by each worker."""
    return TextEncoder(path)
