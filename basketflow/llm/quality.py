"""Document quality by a regularised quadratic discriminant.

Every text becomes a short vector of statistics: how long it is, what its
characters are and how much its words and lines repeat, transformed so that they spread
evenly. Each class (label 1 or 0) is a normal distribution with a mean and a covariance of its own,
shrunk towards the covariance that both share. A score is the probability of
label 1 that follows from the difference of the two log densities, which are
Mahalanobis distances under the classes' cached Cholesky factors.

Means and covariances are aggregated over all labelled rows by Spark; only these
few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import Words, scan_words

STATISTICS = (
    "length", "word_length", "upper_case", "digits", "full_stops", "other_marks", "marked_words", "distinct_words",
    "repeated_neighbours", "line_length")

# Share of the common covariance in each class's own.
SHRINKAGE = 0.05
# Words' worth of the usual share that is added to each share, so that short texts vary less.
_PRIOR_WORDS = 8.0


def _byte_set(values: bytes | range) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(values)] = True
    return found


_UPPER = _byte_set(range(65, 91))
_DIGITS = _byte_set(range(48, 58))
_STOPS = _byte_set(b".,\n")
_OTHER_MARKS = _byte_set(range(33, 127)) & ~_byte_set(b".,") & ~_DIGITS & ~_UPPER & ~_byte_set(range(97, 123))
_LINE_END = _byte_set(b"\n")


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values of each text."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=n)


def _statistics(found: Words) -> np.ndarray:
    """One row of :data:`STATISTICS` per text."""
    n, words = len(found.counts), found.counts.astype(np.float64)
    text, size = found.text_of(), found.ends - found.starts
    chars = _per_text((found.data & 0xC0) != 0x80, found.edges)
    last = found.data[found.ends - 1] if len(found.ends) else found.data[:0]
    pairs, _ = found.windows(2)
    same = np.zeros(len(text))
    same[pairs] = found.hashes[pairs] == found.hashes[pairs + 1]

    def share(count: np.ndarray, of: np.ndarray, usual: float, prior: float = _PRIOR_WORDS) -> np.ndarray:
        return np.arcsin(np.sqrt(np.clip((count + prior * usual) / (of + prior), 0, 1)))

    letters = 5 * _PRIOR_WORDS
    return np.stack([
        np.log1p(words),
        np.log((_per_text(size, found.bounds) + letters) / (words + _PRIOR_WORDS)),
        share(_per_text(_UPPER[found.data], found.edges), chars, 0.02, letters),
        share(_per_text(_DIGITS[found.data], found.edges), chars, 0.005, letters),
        share(_per_text(_STOPS[found.data], found.edges), chars, 0.02, letters),
        share(_per_text(_OTHER_MARKS[found.data], found.edges), chars, 0.002, letters),
        share(_per_text(_OTHER_MARKS[last], found.bounds), words, 0.005),
        np.log((_distinct(found.hashes, text, n) + _PRIOR_WORDS) / (words + _PRIOR_WORDS)),
        share(_per_text(same, found.bounds), words, 0.005),
        np.log((words + _PRIOR_WORDS) / (_per_text(_LINE_END[found.data], found.edges) + 1)),
    ], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in scan_words(batch.column(1)):
            n = len(found.counts)
            values = pa.array(_statistics(found).ravel())
            rows = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(STATISTICS), pa.int32()), values)
            yield pa.record_batch([batch.column(0).slice(found.row, n), rows], names=["id", "statistics"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``statistics``, one value for each of :data:`STATISTICS`.

    A null text counts as an empty one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_measure, "id long, statistics array<double>")


@dataclass(frozen=True)
class _Class:
    share: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        away = np.linalg.solve(self.factor, (x - self.mean).T)
        return np.log(self.share) - np.log(np.diag(self.factor)).sum() - 0.5 * (away ** 2).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Classes by label; one that no row had is missing."""

    classes: dict[int, _Class]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row; without rows of both labels the share of label 1, or 0.5."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0.5)))
        difference = self.classes[0].log_density(x) - self.classes[1].log_density(x)
        return 1 / (1 + np.exp(np.clip(difference, -700, 700)))


def fit_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes to all rows of ``statistics`` whose id has a label, 0 or 1.

    An id with several labels counts once for each different one; null ids and
    labels don't count.
    """
    marks = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    marks = marks.where("id is not null and label in (0, 1)").distinct()
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    rows = statistics.join(marks, "id").groupBy("label").agg(
        F.count("*").alias("rows"), F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance")).collect()
    total = sum(r["rows"] for r in rows)
    own = {}
    for r in rows:
        full = np.zeros((n, n))
        for (i, j), value in zip(pairs, r["covariance"]):
            full[i, j] = full[j, i] = value
        own[r["label"]] = full
    common = sum((r["rows"] / total * own[r["label"]] for r in rows), np.zeros((n, n)))
    # A statistic that never varies keeps a little room, or it would have no density.
    room = np.eye(n) * 1e-4
    return QualityModel({r["label"]: _Class(
        r["rows"] / total, np.array(r["mean"]),
        np.linalg.cholesky((1 - shrinkage) * own[r["label"]] + shrinkage * common + room)) for r in rows})


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        yield pa.record_batch([batch["id"], pa.array(model.scores(x))], names=["id", "score"])


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score``, the probability that the text is of label 1."""
    return statistics.select("id", "statistics").mapInArrow(partial(_score, model=model), "id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(_statistics(words)) for words in scan_words(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.where(score(F.col(text_col).cast("string")) >= least)


def is_held_out(key: Column) -> Column:
    """Marks a third of all documents, by the checksum of their id, for tests of a model."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1
