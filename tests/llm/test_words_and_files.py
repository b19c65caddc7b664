"""Token files round trip, the perfect hash and fingerprints of shingles."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketflow.llm.fingerprints import (
    containment, distinct_shingles, fingerprint, merge_fingerprints, merged, resemblance)
from basketflow.llm.jobs import default_tokenizer
from basketflow.llm.perfect_hash import PerfectHash
from basketflow.llm.token_files import find_documents, token_file_contents, write_token_files
from tests.llm.corpus import documents, odd_texts, words

ODD_SPACES = ["a   b", "x　 y é  z", "don't, it's\n\nme", "<|endoftext|> a<|endoftext|>", "😀 😀\r\n x", "a\x1c b"]


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(n))


def test_token_files_give_back_every_id(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [*odd_texts(), *ODD_SPACES]
    repeated = documents(spark, texts, start=5, key="clash")
    docs = repeated.unionByName(repeated.where("doc_id = 4"))
    shards = write_token_files(docs, default_tokenizer())
    start, expected = 0, []
    for i, text in sorted([*enumerate(texts), (4, texts[4])], key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_contents(shards).collect())) == expected
    found = find_documents(shards, 4)
    assert len(found) == 2 and all(len(ids) == expected[4][2] for ids in found)
    assert len(find_documents(shards, 12)) == 1 and not find_documents(shards, 10 ** 6)


def test_token_files_of_no_documents(spark):
    assert token_file_contents(write_token_files(documents(spark).limit(0), default_tokenizer())).count() == 0


def test_fingerprints_of_small_sets_are_exact(spark):
    texts = [t for t in odd_texts() if len(words(t)) < 100]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    a, b = fingerprint("a"), fingerprint("b")
    for x, y, alike, inside, size in pairs.select(
            "a", "b", resemblance(a, b), containment(a, b), distinct_shingles(merged(a, b))).collect():
        x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words(x), words(y)))
        if len(x | y) < 128:
            assert size == len(x | y)
            assert alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
            assert inside == pytest.approx(len(x & y) / len(x) if x else 1)


def test_merged_fingerprints_are_those_of_all_rows(spark):
    docs = documents(spark).select("source", fingerprint("text").alias("fingerprint"))
    for source, got in merge_fingerprints(docs, ["source"]).collect():
        rows = [r[1] for r in docs.collect() if r[0] == source]
        assert got == sorted({h for r in rows for h in r})[:128]
