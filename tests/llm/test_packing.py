"""Packing of documents into sequences: every token once, no gaps, and few sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketflow.llm.jobs import word_tokenizer
from basketflow.llm.packing import pack, packed_sequences, token_pieces
from basketflow.llm.packing_plan import packing_plan
from tests.llm.corpus import documents, odd_texts

# Made-up texts with odd white space, marks, case and characters of two parts.
ODD = ["a   b", "x　 y é  z", "Don't, IT'S\n\nme", "<|endoftext|> a<|endoftext|>", "😀 😀\r\n x", "a\x1c b 12,5 ...",
       "é É. İI ΑΣ ΑΣ.", "  ", "a.b!?c;;"]


def best_fit(lengths: np.ndarray, capacity: int) -> int:
    rooms: list[int] = []
    n = 0
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect_left(rooms, length)
        n += at == len(rooms)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return n


@pytest.mark.parametrize("low,high,n", [(1, 2049, 5000), (300, 1100, 20_000), (683, 1300, 3000), (700, 701, 1000), (5, 6, 1), (1, 2, 0)])
def test_plan_has_one_place_for_each_document(low, high, n):
    lengths = np.sort(np.random.default_rng(3).integers(low, high, n))
    plan = packing_plan(np.bincount(lengths, minlength=2049))
    sequence, offset = plan.place(lengths, np.arange(n) - np.searchsorted(lengths, lengths))
    held = defaultdict(list)
    for s, o, length in zip(sequence.tolist(), offset.tolist(), lengths.tolist()):
        held[s].append((o, length))
    for parts in held.values():
        at = 0
        for o, length in sorted(parts):
            assert o == at
            at += length
        assert at <= 2048
    assert len(held) == plan.sequences <= 1.002 * best_fit(lengths, 2048)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_sequences_hold_all_ids(spark, capacity):
    texts = [*odd_texts(), *ODD]
    docs = documents(spark, texts, row="clash", length=5, ids="x")
    docs = docs.unionByName(docs.where("doc_id = 4"))
    pieces = token_pieces(docs, word_tokenizer(), capacity=capacity)
    places = pack(pieces, capacity)
    tokenizer = Tokenizer.from_file(word_tokenizer())
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = {r["sequence_id"]: r for r in packed_sequences(pieces, places).collect()}
    found = pieces.join(places, "row").select("doc_id", "piece", "start", "length", "sequence_id", "offset").collect()
    expected = [(i, p, p * capacity) for i, ids in [*whole.items(), (4, whole[4])] for p in range(-(-len(ids) // capacity))]
    assert sorted((r["doc_id"], r["piece"], r["start"]) for r in found) == sorted(expected)
    for r in found:
        ids = np.frombuffer(sequences[r["sequence_id"]]["ids"], "<u4")
        assert ids[r["offset"]:r["offset"] + r["length"]].tolist() == whole[r["doc_id"]][r["start"]:r["start"] + capacity]
    total = sum(len(np.frombuffer(s["ids"], "<u4")) for s in sequences.values())
    assert total == sum(map(len, whole.values())) + len(whole[4]) and all(sum(s["lengths"]) <= capacity for s in sequences.values())
    assert len(sequences) == places.agg(F.max("sequence_id") + 1).first()[0]


def test_no_documents_need_no_sequence(spark):
    pieces = token_pieces(documents(spark).limit(0), word_tokenizer())
    assert pack(pieces).count() == 0 and packed_sequences(pieces, pack(pieces)).count() == 0
