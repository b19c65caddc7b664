"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from basketflow.llm import prefix_trie as module
from basketflow.llm.prefix_trie import conversation_rows, prefix_trie


def plain_trie(talks: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: sum(len(c) == len(node) + 1 and c[:-1] == node for c in members) for node in members}
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(ends), children[node],
                     sum(not children[n] for n in below), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("turns_a_range,columns", [(1 << 20, 32), (1 << 20, 2), (7, 2), (40, 32)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, turns_a_range, columns):
    monkeypatch.setattr(module, "_RANGE_TURNS", turns_a_range)
    monkeypatch.setattr(module, "_COLUMNS", columns)
    # Made-up chat turns: copies of one talk, talks that go on from others, a long one and one that is alone.
    rng = random.Random(turns_a_range + columns)
    talks = {i: [(rng.choice("ua"), rng.choice(["é", "yes", ""])) for _ in range(rng.randint(1, 5))] for i in range(60)}
    talks |= {100 + i: [("u", "common"), ("a", "talk")] for i in range(40)} | {9: [("u", "common"), ("a", "talk"), ("u", "x")]}
    talks |= {200: [("u", "common")] * 70, 201: [("u", "common")] * 40 + [("a", "z")], 202: [("s", "alone")]}
    rows = [(conv, i if i else None, role or None, text or None, "clash", 0) for conv, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "lost", "clash", 0))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids string, depth int")
    got = sorted(map(tuple, prefix_trie(conversation_rows(turns)).collect()), key=repr)
    assert got == sorted(plain_trie(talks), key=repr)


def test_trie_of_conversations_without_turns(spark):
    rows = spark.createDataFrame([(7, [], []), (3, [], [])], "conv long, ids array<long>, chars array<long>")
    assert [tuple(r)[:8] for r in prefix_trie(rows).collect()] == [(3, 0, None, 2, 2, 0, 1, 0)]
    assert prefix_trie(rows.limit(0)).count() == 0
