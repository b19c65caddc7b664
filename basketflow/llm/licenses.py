"""Licences of files: from notices in their text, or from the nearest licence file above.

A notice is compared with every passage of a file that has as many words, across
line breaks, by the cosine of sparse TF-IDF vectors. The weights come from all
files: a word that few of them hold counts more.

1. The number of files that hold it is counted for every word.
2. Tasks know the weights of the notices' words and of all common words. Most
   files lack too much of every notice and are passed over. In the others, a
   rare word weighs what it weighs at least, which settles all passages but
   those where its true weight matters.
3. Files with such passages are joined with the counts of their rare words and
   compared again.

A file without a notice inherits from the nearest folder above that has a
licence file, which is found by joining folders, not files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.staging import staged
from basketflow.llm.words import ALPHANUMERIC, Words, scan_words

# Names by which notices call a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-style license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
PHRASES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the terms of the {}",
           "This work is licensed under the {}", "Use of this source code is governed by a {}")

_GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify it under the terms of the {1} as published by
the Free Software Foundation; either version {2} of the License, or (at your option) any later version.
This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details."""
# Headers of source files and headings of licence files: identifier, text, and the words that a passage can't do without.
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""", "apache 2 0"),
    ("GPL-2.0", _GNU_HEADER.format("program", "GNU General Public License", "2"), "gnu general 2"),
    ("GPL-3.0", _GNU_HEADER.format("program", "GNU General Public License", "3"), "gnu general 3"),
    ("LGPL-2.1", _GNU_HEADER.format("library", "GNU Lesser General Public License", "2.1"), "gnu lesser 2 1"),
    ("LGPL-3.0", _GNU_HEADER.format("library", "GNU Lesser General Public License", "3"), "gnu lesser 3"),
    ("LGPL-2.1", _GNU_HEADER.format("program", "GNU Lesser General Public License", "2.1"), "gnu lesser 2 1"),
    ("LGPL-3.0", _GNU_HEADER.format("program", "GNU Lesser General Public License", "3"), "gnu lesser 3"),
    ("AGPL-3.0", _GNU_HEADER.format("program", "GNU Affero General Public License", "3"), "gnu affero 3"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "mozilla 2 0"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2 0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""", ""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "gnu general 2 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "gnu general 3 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", "gnu lesser 2 1 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "gnu lesser 3 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "gnu affero 3 2007"),
)
# Whole licences, each in a file named by its identifier.
TEXTS = Path(__file__).with_name("license_texts")


def known_notices() -> tuple[tuple[str, str, str], ...]:
    """Short notices, headers and whole licences: identifier, text, and the words that a passage can't do without."""
    short = [(key, phrase.format(name), name) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    tags = [(key, f"SPDX-License-Identifier: {key}", key) for key in NAMES]
    whole = [(path.stem, path.read_text(encoding="utf-8"), "") for path in sorted(TEXTS.glob("*.txt"))]
    return *short, *tags, *HEADERS, *whole


# Least cosine of a passage and a notice.
SIMILARITY = 0.8
# Words in at least one file of so many are common.
COMMON = 100
# Names of files that speak for their folder: the bare name, or with a licence after it, as plain or marked-up text.
LICENSE_FILE = (r"(?i)^(licen[cs]e|copying)(\.(mit|isc|bsd|apache|mpl|a?gpl|lgpl|lesser|lib))?(-[a-z0-9]+(\.\d+)*)*"
                r"(\.(txt|md|rst|html?))?$")


def _scan(texts: pa.Array) -> Iterator[Words]:
    return scan_words(texts, ALPHANUMERIC, lower=True)


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(found.hashes for found in _scan(pa.array([text])))])


def _find(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
    return np.where(values[at] == hashes, at, -1)


def _count_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of some files at a time, with the number of these files that hold them."""
    for batch in batches:
        for found in _scan(batch["text"]):
            order = np.argsort(found.hashes, kind="stable")
            word, text = found.hashes[order], found.text_of()[order]
            first = np.ones(len(word), dtype=bool)
            first[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
            values, files = np.unique(word[first], return_counts=True)
            yield pa.record_batch({"word": pa.array(values.view(np.int64)), "files": pa.array(files, pa.int64())})


@dataclass(frozen=True)
class Notices:
    """Known notices as unit vectors over the words that any of them has, and the weights of words.

    ``words`` are the notices' and all common words, sorted, with their
    ``weights``; any other word is in fewer than one of ``COMMON`` files.
    """

    names: tuple[str, ...]
    lengths: np.ndarray
    needed: tuple[np.ndarray, ...]
    vocabulary: np.ndarray
    vectors: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    n_files: int

    @classmethod
    def weighted(cls, notices: tuple[tuple[str, str, str], ...], counts: DataFrame, n_files: int) -> Notices:
        texts = [_hashes(text) for _, text, _ in notices]
        vocabulary = np.unique(np.concatenate(texts))
        kept = (F.col("files") * COMMON >= n_files) | F.col("word").isin(vocabulary.view(np.int64).tolist())
        known = counts.where(kept).toPandas()
        words = np.concatenate([known["word"].to_numpy(dtype=np.int64).view(np.uint64), vocabulary])
        files = np.concatenate([known["files"].to_numpy(dtype=np.int64), np.zeros(len(vocabulary), np.int64)])
        words, first = np.unique(words, return_index=True)
        weights = word_weight(files[first], n_files)
        vectors = np.stack([np.bincount(_find(vocabulary, t), minlength=len(vocabulary)) for t in texts])
        vectors = vectors * weights[_find(words, vocabulary)]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls(tuple(name for name, _, _ in notices), np.array([len(t) for t in texts]),
                   tuple(_find(vocabulary, _hashes(marks)) for _, _, marks in notices),
                   vocabulary, vectors, words, weights, n_files)

    def possible(self, found: Words, least: float) -> np.ndarray:
        """Per text and notice: whether the text has enough of the notice's words."""
        word = _find(self.vocabulary, found.hashes)
        has = np.zeros((len(found.counts), len(self.vocabulary)), dtype=np.float32)
        has[found.text_of()[word >= 0], word[word >= 0]] = 1
        # A passage's cosine is at most the length of the notice's vector over the words they share.
        enough = has @ (self.vectors ** 2).astype(np.float32).T >= least ** 2 - 1e-4
        for k, needed in enumerate(self.needed):
            enough[:, k] &= has[:, needed].all(axis=1)
        return enough

    def best(self, hashes: np.ndarray, among: np.ndarray, least: float,
             rare: dict[int, int]) -> tuple[float, int, np.ndarray]:
        """The best cosine of a text's passages and its notice, or 0 and -1.

        Last come rare words without a count in ``rare`` whose true weight could
        change that.
        """
        at = _find(self.words, hashes)
        weight = np.where(at >= 0, self.weights[at], word_weight(self.n_files / COMMON, self.n_files))
        unsure = at < 0
        if rare:
            values = np.array(sorted(rare), dtype=np.int64)
            files = np.array([rare[v] for v in values.tolist()])
            order = np.argsort(values.view(np.uint64))
            given = _find(values.view(np.uint64)[order], hashes)
            weight = np.where(unsure & (given >= 0), word_weight(files[order][given], self.n_files), weight)
            unsure &= given < 0
        word = _find(self.vocabulary, hashes)
        cosines = {k: _window_cosines(hashes, weight, np.where(word >= 0, self.vectors[k][word], 0.0),
                                      int(self.lengths[k]), [word == w for w in self.needed[k]]) for k in among.tolist()}
        doubts = np.concatenate([[0], np.cumsum(unsure)])
        top, notice, open_ = 0.0, -1, {}
        for k, cosine in cosines.items():
            size = len(hashes) - len(cosine) + 1
            open_[k] = doubts[size:] > doubts[:-size]
            sure = np.where(open_[k], 0.0, cosine).max()
            # Of equally good notices, the longest says most.
            if sure >= least and (round(sure, 9), self.lengths[k]) > (round(top, 9), self.lengths[notice] if notice >= 0 else 0):
                top, notice = float(sure), k
        wanted = np.zeros(len(hashes) + 1, dtype=np.int64)
        for k, cosine in cosines.items():
            start = np.flatnonzero(open_[k] & (cosine >= max(top, least)))
            np.add.at(wanted, start, 1)
            np.add.at(wanted, start + len(hashes) - len(cosine) + 1, -1)
        return top, notice, np.unique(hashes[(np.cumsum(wanted)[:-1] > 0) & unsure])


def word_weight(files: np.ndarray | float, n_files: int) -> np.ndarray:
    """Inverse document frequency of words that so many of all files hold."""
    return np.log((1 + n_files) / (1 + files)) + 1


def _window_cosines(hashes: np.ndarray, weight: np.ndarray, notice: np.ndarray, size: int,
                    needed: list[np.ndarray]) -> np.ndarray:
    """Cosine of a notice and each passage of ``size`` words; 0 where one of the needed words is missing.

    ``notice`` holds the notice's value for each word of the text. A passage's
    squared length follows from the one before by the word that goes and the
    word that comes.
    """
    n = len(hashes)
    size = min(size, n)
    start = np.arange(n - size + 1)
    which = np.unique(hashes, return_inverse=True)[1].astype(np.int64) * (n + 1)
    places = np.sort(which + np.arange(n))

    def occurrences(word: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.searchsorted(places, which[word] + last) - np.searchsorted(places, which[word] + first)

    square = weight ** 2
    begin = np.arange(size)
    length = np.full(len(start), (square[:size] * occurrences(begin, 0 * begin, 0 * begin + size)).sum())
    gone, come = start[:-1], start[:-1] + size
    length[1:] += np.cumsum(square[come] * (2 * occurrences(come, gone + 1, come) + 1)
                            - square[gone] * (2 * occurrences(gone, gone, come) - 1))
    shared = np.concatenate([[0.0], np.cumsum(notice * weight)])
    cosine = (shared[size:] - shared[:n - size + 1]) / np.sqrt(length)
    for here in needed:
        seen = np.concatenate([[0], np.cumsum(here)])
        cosine[seen[size:] == seen[:n - size + 1]] = 0
    return cosine


def _notice_of(batches: Iterator[pa.RecordBatch], notices: Notices, least: float) -> Iterator[pa.RecordBatch]:
    """Notice of each file; with its text and rare words where these have to be weighed first."""
    for batch in batches:
        counts = batch["counts"].to_pylist() if "counts" in batch.schema.names else None
        for found in _scan(batch["text"]):
            n = len(found.counts)
            names, cosines, rare = [None] * n, [None] * n, [None] * n
            possible = notices.possible(found, least)
            for t in np.flatnonzero(possible.any(axis=1)).tolist():
                given = {c["word"]: c["files"] for c in counts[found.row + t]} if counts else {}
                cosine, notice, words = notices.best(found.hashes[found.bounds[t]:found.bounds[t + 1]],
                                                     np.flatnonzero(possible[t]), least, given)
                if notice >= 0:
                    names[t], cosines[t] = notices.names[notice], cosine
                if len(words) and not counts:
                    rare[t] = words.view(np.int64).tolist()
            rows = batch.slice(found.row, n)
            kept = pa.array([None if r is None else i for i, r in enumerate(rare)], pa.int64())
            yield pa.record_batch({
                "path": rows["path"], "own_license": pa.array(names, pa.string()), "similarity": pa.array(cosines, pa.float64()),
                "rare": pa.array(rare, pa.list_(pa.int64())),
                "text": rows["text"].take(kept)})


def _own_licenses(texts: DataFrame, notices: tuple[tuple[str, str, str], ...], least: float) -> DataFrame:
    """The most alike notice of each file."""
    counts = staged(texts.mapInArrow(_count_files, "word long, files long")
                    .groupBy("word").agg(F.sum("files").alias("files")), "word-files")
    compare = partial(_notice_of, notices=Notices.weighted(notices, counts, texts.count()), least=least)
    columns = "path string, own_license string, similarity double, rare array<long>, text string"
    found = staged(texts.mapInArrow(compare, columns).withColumn("row", F.monotonically_increasing_id()), "notices")
    unsure = found.where("rare is not null")
    weighed = (unsure.select("row", F.explode("rare").alias("word")).join(counts, "word")
               .groupBy("row").agg(F.collect_list(F.struct("word", "files")).alias("counts")))
    again = unsure.select("row", "path", "text").join(weighed, "row").select("path", "text", "counts")
    result = ["path", "own_license", "similarity"]
    return found.where("rare is null").select(result).union(again.mapInArrow(compare, columns).select(result))


def _folder(path: Column) -> Column:
    """The folder part of a path without its last slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _folders_above(folder: Column) -> Column:
    """The folder itself and all above it, each with its depth."""
    names = F.split(folder, "/")
    depths = F.when(folder == "", F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.size(names)))
    return F.transform(depths, lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(names, 1, d), "/").alias("above")))


def file_licenses(files: DataFrame, notices: tuple[tuple[str, str, str], ...] | None = None, least: float = SIMILARITY,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence that applies to each file.

    Returns one row per input row: ``path``, ``own_license`` (of the most alike
    passage, null without one), ``similarity``, ``license`` (the file's own or the
    inherited one) and ``inherited_from``, the folder that it comes from. Where
    a folder has several licence files, the most alike one counts, and of equally alike ones the last by name. Without
    ``notices``, :func:`known_notices` are looked for. Null and
    empty texts have no notice; a null path inherits nothing.
    """
    texts = files.select(F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    found = staged(_own_licenses(texts, notices or known_notices(), least), "licenses")
    found = found.withColumn("folder", _folder(F.col("path")))
    speaking = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    given = (found.where(speaking & F.col("own_license").isNotNull())
             .groupBy(F.col("folder").alias("above")).agg(F.max(F.struct(F.round("similarity", 9), "own_license")).alias("best"))
             .select("above", F.col("best.own_license").alias("license")))
    folders = found.where("folder is not null").select("folder").distinct()
    inherited = (folders.select("folder", F.inline(_folders_above(F.col("folder")))).join(given, "above")
                 .groupBy("folder").agg(F.max(F.struct("depth", "license", "above")).alias("nearest")))
    own = F.col("own_license")
    return found.join(inherited, "folder", "left").select(
        "path", "own_license", "similarity", F.coalesce(own, "nearest.license").alias("license"),
        F.when(own.isNull(), F.col("nearest.above")).alias("inherited_from"))
