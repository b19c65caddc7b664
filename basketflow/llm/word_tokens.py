"""Token ids by a tokenizer that works on words and drops white space.

As in :mod:`basketflow.llm.tokens`, texts are cut where no token can reach
across and every distinct piece is encoded once. Such a tokenizer changes the
length of what it reads (case, white space), so pieces are encoded one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from basketflow.llm.tokens import TextEncoder, _slots


class WordEncoder(TextEncoder):
    """Encodes texts with a word-level file of the ``tokenizers`` library."""

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple:
        """Encode pieces; returns where their ids are kept and how many there are."""
        pieces = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        n = np.fromiter(map(len, found), np.int64, len(found))
        at = self._used + np.cumsum(n) - n
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(n.sum()))
        if self._used + len(new) > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(len(self._ids) + len(new), np.uint32)])
        self._ids[self._used:self._used + len(new)] = new
        self._used += len(new)
        slots, own = np.unique(_slots(keys), return_index=True)
        self._keys[slots], self._at[slots], self._n[slots] = keys[own], at[own], n[own]
        return at, n


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept by each worker."""
    return WordEncoder(path)
