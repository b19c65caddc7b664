"""Near duplicates, repeated passages and benchmark overlap against plain brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.decontamination import benchmark_overlap, drop_contaminated
from basketflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketflow.llm.repeats import remove_repeats
from tests.llm.corpus import documents, lower, odd_texts, words


def groups_of(sets: dict[int, set], percent: int) -> dict[int, int]:
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, size, percent):
    sets = {}
    for i, text in enumerate(odd_texts()):
        w = words(lower(text))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    expected = groups_of(sets, percent)
    docs = documents(spark, component="clash", band=1)
    got = near_duplicate_groups(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        k: (len(sets[k]), g, g == k) for k, g in expected.items()}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, kept="clash")
    nameless = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    kept = drop_near_duplicates(docs.unionByName(docs.where("doc_id = 3")).unionByName(nameless))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    groups = [r["doc_id"] for r in near_duplicate_groups(docs).where("kept").collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups) and ids.count(None) == 1


def test_other_texts_under_a_repeated_id_stay(spark):
    rows = [(1, "one two three four five six"), (2, "ONE two three four five six"), (2, "another text that nothing else is like"),
            (2, "a third text under the same number"), (2, "a third text under the same number")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], *rows[2:]})


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_go(spark, window):
    texts = odd_texts()
    seen = Counter(tuple(w[i:i + window]) for w in map(words, texts) for i in range(len(w) - window + 1))
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(documents(spark, places=1, digest="x"), window).collect()}
    for k, w in enumerate(map(words, texts)):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        assert got[k] == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)), k


def test_benchmark_overlap(spark):
    texts = odd_texts()
    alphanumeric = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = {"long": " ".join(words(texts[5])[50:90]), "short": "one", "copy": texts[2], "none": None, "marks": "?!",
             "own": "not in any text at all " * 4}
    windows = defaultdict(set)
    for name, text in items.items():
        w = re.findall(alphanumeric, lower(text))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(name)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = documents(spark, items="clash", hash=1)
    got = {r["doc_id"]: tuple(r)[1:] for r in benchmark_overlap(docs, benchmark).collect()}
    bad = set()
    for k, text in enumerate(texts):
        w, hit, names = re.findall(alphanumeric, lower(text)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    names |= found
                    hit |= set(range(i, i + n))
        assert got[k] == (len(w), len(hit), sorted(names)), k
        bad |= {k} if hit and 20 * len(hit) >= len(w) else set()
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert bad and {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - bad


def test_empty_tables_give_empty_results(spark):
    none, some = documents(spark).limit(0), documents(spark)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicate_groups(none).count() == remove_repeats(none).count() == drop_near_duplicates(none).count() == 0
    assert benchmark_overlap(some, benchmark).where("n_hit > 0 or size(items) > 0").count() == 0


def test_extra_columns_come_through_whatever_their_names(spark):
    docs = documents(spark, doc_id_row="own", _digest=1, digest=2, row=3)
    docs = docs.unionByName(docs.where("doc_id = 4"))
    benchmark = spark.createDataFrame([(1, odd_texts()[1])], "item_id long, text string")
    for kept in (drop_near_duplicates(docs), drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
        assert kept.where("doc_id_row <> 'own' or _digest <> 1 or digest <> 2 or row <> 3").count() == 0
