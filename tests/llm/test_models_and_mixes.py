"""Quality scores, language model scores, source mixes, licences and chat texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.llm import jobs, mixing
from basketflow.llm.conversations import chat_texts
from basketflow.llm.language_model import score_documents
from basketflow.llm.licenses import TEXTS, file_licenses
from basketflow.llm.quality import document_statistics, fit_quality, keep_good, score_quality
from tests.llm.corpus import documents, odd_texts, words


def test_quality_of_documents_not_learnt_from(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    scored = jobs.quality_scores(spark, sf001)
    assert scored.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    right, n = scored.where("held_out").join(labels, "doc_id").select(
        F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95 * n


def test_quality_without_labels_or_texts(spark):
    docs = documents(spark, statistics="clash")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    statistics = document_statistics(docs)
    for marks, score in ((labels, 1.0), (labels.limit(0), 0.5)):
        model = fit_quality(statistics, marks)
        assert {r["score"] for r in score_quality(statistics, model).collect()} == {score}
        assert keep_good(docs, model).count() == docs.count() and keep_good(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores(spark, order):
    texts = [*odd_texts(), "one two three", "one two four", "two three one two three"]
    grams = [[Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for n in range(1, order + 1)]
             for w in map(words, texts)]
    total = [sum((g[n] for g in grams), Counter()) for n in range(order)]
    got = {r["doc_id"]: r for r in score_documents(documents(spark, texts, pack=1, n="x"), order).collect()}
    assert len(got) == len(texts)
    for k, w in enumerate(map(words, texts)):
        left = sum(total[0].values()) - len(w)
        elsewhere = lambda gram: total[len(gram) - 1][gram] - grams[k][len(gram) - 1][gram]
        score = 0.0
        for i in range(len(w)):
            gram = next((g for n in range(order, 1, -1) if n <= i + 1 and elsewhere(g := tuple(w[i + 1 - n:i + 1]))), (w[i],))
            share = elsewhere(gram) / elsewhere(gram[:-1]) if len(gram) > 1 else max(elsewhere(gram), 0.5) / max(left, 1)
            score += math.log(share) + (order - len(gram)) * math.log(0.4)
        assert got[k]["n_words"] == len(w) and got[k]["log_score"] == pytest.approx(score), k
        assert (got[k]["mean_log_score"] is None) == (not w)


def test_language_model_scores_know_word_order_beyond_pairs(spark):
    # All pairs of the last two texts are equally frequent elsewhere, but only "p x y" is.
    docs = documents(spark, ["p x y", "q x z", "p x y", "p x z"])
    got = {r["doc_id"]: r["log_score"] for r in score_documents(docs).collect()}
    assert got[2] > got[3] + 0.1


def plain_targets(sizes: dict) -> dict:
    """Shares by weight 5, 2, 1 of one and a half times all words, none above twice its source."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        left, open_ = 1.5 * sum(sizes.values()) - sum(full.values()), [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in above}


@pytest.mark.parametrize("n,longest", [(6000, 5), (60, 5), (80, 900)])
def test_source_mix_meets_its_targets(spark, n, longest):
    texts = [" ".join(["word"] * (longest if i % 20 == 0 else 1 + i % 5)) for i in range(n)]
    docs = documents(spark, texts, target="clash", size=3, plan="x", copy=4, _copy=7, _plan=8)
    targets = mixing.plan_mix(docs)
    plan = {r["source"]: r for r in targets.collect()}
    sizes = {s: 0 for s in plan}
    for r in docs.collect():
        sizes[r["source"]] += len(words(r["text"]))
    assert len(plan) == 4 and {s: r["source_size"] for s, r in plan.items()} == sizes
    assert {s: r["target"] for s, r in plan.items()} == pytest.approx(plain_targets(sizes))
    mix = mixing.mix_documents(docs, targets)
    assert mix.columns == docs.columns and mix.where("_copy <> 7 or copy <> 4").count() == 0
    taken = {s: k for s, k in mix.groupBy("source").agg(F.sum(mixing.word_count("text"))).collect()}
    # As near as half the longest document allows.
    assert all(abs(taken.get(s, 0) - r["target"]) <= longest / 2 + 1 + 0.001 * r["target"] for s, r in plan.items())
    copies = {r["doc_id"]: r["copies"] for r in mixing.copies_per_document(docs, targets).collect()}
    assert copies == {**dict.fromkeys(range(n), 0), **{k: c for k, c in mix.groupBy("doc_id").count().collect()}}
    assert max(copies.values()) <= 2 and mix.exceptAll(mixing.mix_documents(docs, targets)).count() == 0


def test_source_mix_of_no_documents(spark):
    docs = documents(spark).limit(0)
    assert mixing.mix_documents(docs, mixing.plan_mix(docs)).count() == 0
    empty = documents(spark, ["", None, " "])
    assert mixing.mix_documents(empty, mixing.plan_mix(empty)).count() == 3


def test_only_licence_files_speak_for_their_folder(spark):
    # Made-up project files: code about licences beside the licence itself, and notices that are equally alike.
    mit, other = "Released under the MIT License.", "Licensed under CC BY-NC 4.0."
    files = {"a/LICENSE": mit, "a/license.py": other, "a/license-check.py": other, "a/copying_utils.c": other, "a/x.c": "",
             "b/LICENSE-MIT": mit, "b/x.c": "", "c/COPYING.LESSER.txt": other, "c/x.c": "", "d/license.rs": mit, "d/x.c": "",
             "e/LICENSE-APACHE-2.0.md": other, "e/LICENSE.txt": mit, "e/x.c": ""}
    found = file_licenses(spark.createDataFrame([*files.items()], "path string, text string")).collect()
    assert {r["path"][0]: r["license"] for r in found if r["path"].endswith("x.c")} == {
        "a": "MIT", "b": "MIT", "c": "CC-BY-NC-4.0", "d": None, "e": "MIT"}
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_come_from_text_or_the_nearest_folder_above(spark):
    # Made-up project files.
    files = {
        "LICENSE": "Released under the MIT License.", "a/x.py": "import os", "a/b/COPYING": None,
        "a/b/LICENSE.txt": "text\nThis work is licensed under the GNU General Public License, version 3.\nmore",
        "a/b/c/d.py": "", "a/b/own.py": "# Licensed under the Apache License, Version 2.0\ncode", "a/bc/e.py": "the license",
        "license_tool.py": "Licensed under CC BY-NC 4.0."}
    rows = [*files.items(), ("a/x.py", "import os"), (None, "Released under the MIT License.")]
    found = file_licenses(spark.createDataFrame(rows, "path string, text string").withColumn("folder", F.lit(1)))
    got = Counter((r["path"], r["own_license"], r["license"], r["inherited_from"]) for r in found.collect())
    assert got == Counter({
        ("LICENSE", "MIT", "MIT", None): 1, ("a/x.py", None, "MIT", ""): 2, ("a/b/COPYING", None, "GPL-3.0", "a/b"): 1,
        ("a/b/LICENSE.txt", "GPL-3.0", "GPL-3.0", None): 1, ("a/b/c/d.py", None, "GPL-3.0", "a/b"): 1,
        ("a/b/own.py", "Apache-2.0", "Apache-2.0", None): 1, ("a/bc/e.py", None, "MIT", ""): 1,
        ("license_tool.py", "CC-BY-NC-4.0", "CC-BY-NC-4.0", None): 1, (None, "MIT", "MIT", None): 1})


def test_licence_notices_beside_other_text(spark):
    # Made-up project files. Common and rare words stand beside and within notices.
    texts = ["Released under the MIT License in all of its parts and wherever else", "Released under the rarely MIT License",
             "Released rarely MIT License", "rarely", "Licensed under the Other License, Version 2.0",
             *[f"in all of its parts the {i} under" for i in range(400)]]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    got = {int(r["path"]): r for r in file_licenses(files).collect()}
    assert len(got) == len(texts) and {k for k, r in got.items() if r["own_license"]} == {0, 2}
    held = [set(re.findall(r"\w+", t.lower())) for t in texts]
    weight = lambda word: math.log((1 + len(texts)) / (1 + sum(word in h for h in held))) + 1
    length = lambda words: math.sqrt(sum(weight(w) ** 2 for w in words))
    notice = {"released", "under", "the", "mit", "license"}
    passage = {"released", "rarely", "mit", "license"}
    assert got[0]["similarity"] == pytest.approx(1)
    assert got[2]["similarity"] == pytest.approx(length(notice & passage) ** 2 / length(notice) / length(passage))


def test_licence_headers_and_whole_licences(spark):
    # Made-up project files with usual licence wordings.
    gnu = """/* tool.c
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {0}General Public License as published by
 * the Free Software Foundation, either version {1} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {0}General Public License for more details. */
int main() {{ return 0; }}"""
    files = {
        "gpl3.c": (gnu.format("", 3), "GPL-3.0"), "gpl2.c": (gnu.format("", 2), "GPL-2.0"),
        "agpl.c": (gnu.format("Affero ", 3), "AGPL-3.0"), "lgpl.c": (gnu.format("Lesser ", 3), "LGPL-3.0"),
        "mit.py": ("# Licensed under the MIT License.\nimport os", "MIT"), "tag.py": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"),
        "tag.rs": ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        "wrapped.py": ("# Distributed under the terms of the Apache\n# License, Version 2.0.", "Apache-2.0"),
        "heading": ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "GPL-3.0"),
        "other.py": ("# Licensed under the Eclipse Public License, Version 2.0", None), "plain.py": ("import os", None)}
    for path in TEXTS.glob("*.txt"):
        text = path.read_text(encoding="utf-8").replace("copyright holder", "Example Company")
        files[f"{path.stem}/LICENSE"] = f"Copyright (c) 2020 Example Company\n\n{text}", path.stem
        files[f"{path.stem}/src/x.py"] = "import os", None
    assert len(files) > 25
    rows = [(path, text) for path, (text, _) in files.items()] + [(f"{i}.txt", f"text of the file {i}") for i in range(300)]
    got = {r["path"]: r for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: got[path]["own_license"] for path in files} == {path: name for path, (_, name) in files.items()}
    assert all(got[f"{path.stem}/src/x.py"]["license"] == path.stem for path in TEXTS.glob("*.txt"))


def test_chat_texts_hold_each_conversation_once(spark):
    # Made-up chat turns: 2 is a snapshot of 1, 3 equals 1, 4 differs at its end, 5 is long.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", None), ("assistant", "<|im_end|>")]
    logs = {1: talk, 2: talk[:2], 3: talk, 4: [*talk[:3], ("assistant", "bye")], 5: [(None, str(i)) for i in range(2500)]}
    rows = [(k, i, *turn) for k, turns in logs.items() for i, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat_texts(turns.withColumn("position", F.lit("clash"))).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in got) == [
        (1, 0, 4), (4, 0, 4), (5, 0, 1000), (5, 1, 1000), (5, 2, 500)]
    assert next(r["text"] for r in got if r["conv_id"] == 1) == (
        "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n< |im_end| ><|im_end|>\n")
    long = "".join(r["text"] for r in sorted(got, key=lambda r: r["part"]) if r["conv_id"] == 5)
    assert long == "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(2500))
    assert chat_texts(turns.limit(0)).count() == 0
