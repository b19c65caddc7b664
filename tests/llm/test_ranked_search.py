"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from basketflow.llm import ranked_search
from basketflow.llm.ball_tree import BallTree
from basketflow.llm.ranked_search import ranked_documents
from tests.llm.corpus import documents, lower, odd_texts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_ranking(texts: dict, items: list, best: int = 10) -> list[tuple]:
    held = {k: Counter(re.findall(TERM, lower(t))) for k, t in texts.items()}
    n, total = sum(bool(h) for h in held.values()), sum(h.total() for h in held.values())
    holders = Counter(t for h in held.values() for t in h)
    rows = []
    for item, text in items:
        scored = []
        for k, h in held.items():
            m = 10 + 90 * h.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * h[t] // (1000 * h[t] + 8 * m))
                        for t in set(re.findall(TERM, lower(text))) if h[t])
            scored += [(-score, k)] if score > 0 else []
        rows += [(item, i, k, -s) for i, (s, k) in enumerate(sorted(scored)[:best], 1)]
    return rows


@pytest.mark.parametrize("block,cells", [(1 << 18, 1 << 23), (4000, 3000)])
def test_ranking_equals_plain_scores(spark, monkeypatch, block, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "_TREE_CELLS", cells)
    texts = [*odd_texts(), *odd_texts(8), *odd_texts(9), *["tie A1", "a1 TIE", "tie"] * 5]
    items = [(i, t) for i, t in enumerate([texts[1], texts[3], "tie a1 tie", "", None, "nowhere-else", texts[5], "é ä x"])]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    docs = documents(spark, texts, query="clash", rank=1, score=2)
    got = ranked_documents(docs, asked.selectExpr("*", "1 as id")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(dict(enumerate(texts)), items))


def test_search_without_documents_or_items(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 5, 400])
def test_ball_tree_bounds_hold_for_all_later_leaves(rows):
    rng = np.random.default_rng(5)
    values = np.where(rng.random((rows, 30)) < 0.2, rng.integers(0, 3 * 10 ** 10, (rows, 30)), 0).astype(float)
    tree = BallTree(values.copy(), leaf_rows=4)
    columns = np.array([1, 4, 20])
    found = list(tree.leaves(columns))
    sums = values[:, columns].sum(axis=1)
    assert sorted(i for _, part, _ in found for i in part) == list(range(rows))
    for i, (bound, part, own) in enumerate(found):
        assert (own == sums[part]).all() and all(bound >= later.max() for _, _, later in found[i:])
