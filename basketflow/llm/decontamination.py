"""Benchmark decontamination by winnowed fingerprints.

A fingerprint is the hash of ``GRAM`` words. Of the fingerprints in each run of
``WINDOW`` words only the least is kept, on both sides, so every window that a
document shares with a benchmark item has a kept fingerprint in common. Common
ones are joined and extended word by word, as far as the two texts agree. An
item shorter than a window is looked for as a whole.

Both tables can be of any size. A bit table of fixed size keeps fingerprints
that no item has from being moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.bits import bit_table, may_contain
from basketflow.llm.staging import staged, unused_name
from basketflow.llm.words import ALPHANUMERIC, Words, mix, scan_words

WINDOW = 13
# Long enough that a stem which many items begin with seldom fills one.
GRAM = 9
# Words around a fingerprint that a window holding it can reach.
REACH = WINDOW - GRAM
CONTEXT = GRAM + 2 * REACH

_CANDIDATE = "hash long, size int, at array<int>, context binary"


def _kept_fingerprints(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints that are least in some window."""
    n = len(found.hashes)
    first, hashes = found.windows(GRAM)
    values = np.full(n + REACH, np.iinfo(np.uint64).max, dtype=np.uint64)
    values[first] = hashes
    least = values[:n].copy()
    for i in range(1, REACH + 1):
        np.minimum(least, values[i:n + i], out=least)
    whole = np.zeros(n + REACH, dtype=np.uint64)
    windows, _ = found.windows(WINDOW)
    whole[windows + REACH] = least[windows]
    most = whole[:n].copy()
    for i in range(1, REACH + 1):
        np.maximum(most, whole[i:n + i], out=most)
    kept = first[most[first] == hashes]
    return kept, values[kept]


def _contexts(found: Words, at: np.ndarray, outside: int) -> np.ndarray:
    """Hashes of the words around each fingerprint; ``outside`` beyond its text."""
    places = at[:, None] + np.arange(-REACH, GRAM + REACH)
    text = np.searchsorted(found.bounds, at, side="right") - 1
    inside = (places >= found.bounds[text][:, None]) & (places < found.bounds[text + 1][:, None])
    return np.where(inside, found.hashes[np.clip(places, 0, len(found.hashes) - 1)], np.uint64(outside))


def _candidates(found: Words, table: np.ndarray | None, sizes: list[int]) -> pa.ListArray:
    """Per text, what may be shared with an item: fingerprints, and short items."""
    at, hashes = _kept_fingerprints(found)
    if table is not None:
        near = may_contain(table, hashes)
        at, hashes = at[near], hashes[near]
    rows = [(found.text_of()[at], hashes, np.zeros(len(at), np.int32), at, np.arange(len(at)))]
    for size in sizes:
        first, short = found.windows(size)
        near = may_contain(table, short)
        first, short = first[near], short[near]
        rows.append((found.text_of()[first], short, np.full(len(first), size, np.int32), first, np.full(len(first), -1)))
    text, hashes, size, at, context = (np.concatenate(x) for x in zip(*rows))
    order = np.lexsort((at, hashes, size, text))
    text, hashes, size, at, context = text[order], hashes[order], size[order], at[order], context[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]) | (size[1:] != size[:-1]) | (size[1:] == 0)
    groups = np.flatnonzero(new)
    around = _contexts(found, at[groups], 0) if len(groups) else np.zeros((0, CONTEXT), np.uint64)
    blobs = pa.array([None if size[g] else a.tobytes() for g, a in zip(groups, around)], pa.binary())
    within = at - found.bounds[text]
    structs = pa.StructArray.from_arrays(
        [pa.array(hashes[groups].view(np.int64)), pa.array(size[groups]),
         pa.ListArray.from_arrays(pa.array(np.append(groups, len(at)), pa.int32()), pa.array(within, pa.int32())), blobs],
        ["hash", "size", "at", "context"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[groups], np.arange(len(found.bounds))), pa.int32()), structs)


def _scan(batches: Iterator[pa.RecordBatch], table, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in scan_words(batch.column(batch.num_columns - 1), ALPHANUMERIC, lower=True):
            n = len(found.bounds) - 1
            columns = [batch.column(i).slice(found.row, n) for i in range(batch.num_columns - 1)]
            yield pa.record_batch([*columns, pa.array(found.counts, pa.int64()), _candidates(found, table.value, sizes)],
                                  names=[*batch.schema.names[:-1], "n_words", "candidates"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of items with the words around them, or a short item's hash."""
    for batch in batches:
        for found in scan_words(batch.column(1), ALPHANUMERIC, lower=True):
            at, hashes = _kept_fingerprints(found)
            text = found.text_of()[at]
            # Another mark than in documents, so that two texts' ends never agree.
            around = _contexts(found, at, 1)
            short = np.flatnonzero((found.counts > 0) & (found.counts < WINDOW))
            whole = found.spans(found.bounds[short], found.bounds[short + 1])
            ids = batch.column(0).slice(found.row, len(found.bounds) - 1)
            yield pa.record_batch({
                "item": ids.take(pa.array(np.concatenate([text, short]))),
                "hash": pa.array(np.concatenate([hashes, whole]).view(np.int64)),
                "size": pa.array(np.concatenate([np.zeros(len(at)), found.counts[short]]).astype(np.int32)),
                "around": pa.array([a.tobytes() for a in around] + [None] * len(short), pa.binary())})


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a document that agree with an item around a common fingerprint."""
    for batch in batches:
        size = batch["size"].to_numpy()
        at, bounds = batch["at"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch["at"].value_lengths().to_numpy())])
        left, right = np.zeros(len(size), np.int64), size.astype(np.int64)
        long = np.flatnonzero(size == 0)
        if len(long):
            mine, theirs = (np.frombuffer(b"".join(batch[c].take(pa.array(long)).to_pylist()), np.uint64).reshape(-1, CONTEXT)
                            for c in ("context", "around"))
            same = mine == theirs
            left[long] = np.logical_and.accumulate(same[:, REACH - 1::-1], axis=1).sum(axis=1)
            right[long] = np.where(same[:, REACH:REACH + GRAM].all(axis=1),
                                   GRAM + np.logical_and.accumulate(same[:, REACH + GRAM:], axis=1).sum(axis=1), -WINDOW)
        good = np.flatnonzero((size > 0) | (left + right >= WINDOW))
        n = np.diff(bounds)
        spans = pa.StructArray.from_arrays([pa.array(at - np.repeat(left, n), pa.int32()),
                                            pa.array(at + np.repeat(right, n), pa.int32())], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)
        yield pa.record_batch([batch["row"], batch["items"], spans], names=["row", "items", "spans"]).take(pa.array(good))


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans, which are sorted."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n")))["n"]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",),
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a window which a benchmark item has too.

    A window is 13 words in a row, or the whole of a shorter item. Words are runs
    of ASCII letters, lower-cased, digits and non-ASCII characters. Returns one row per
    document: the columns ``keys``, ``n_words``, ``n_hit`` and ``items``, the
    ids (as sorted strings) of the items with a common window. Null texts have no words;
    items without an id count as hits but aren't listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    index = staged(items.mapInArrow(_index, "item string, hash long, size int, around binary")
                   .groupBy("hash", "size", "around").agg(F.collect_set("item").alias("items")), "benchmark")
    sizes = sorted(r[0] for r in index.where("size > 0").select("size").distinct().collect())
    table = spark.sparkContext.broadcast(bit_table(index, "hash"))

    names = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(text_col).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema[:-1])
    scanned = staged(texts.mapInArrow(partial(_scan, table=table, sizes=sizes),
                                      f"{schema}, n_words long, candidates array<struct<{_CANDIDATE.replace(' ', ':').replace(',:', ',')}>>")
                     .withColumn("row", F.monotonically_increasing_id()), "scanned")
    hits = (scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
            .join(index, ["hash", "size"])
            .select("row", "size", "at", "context", "around", "items")
            .mapInArrow(_extend, "row long, items array<string>, spans array<struct<start:int,end:int>>")
            .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                                F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans")))
    return scanned.join(hits, "row", "left").select(
        *[F.col(n).alias(k) for k, n in zip(keys, names)], "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(percent: int = 5) -> Column:
    """Whether hit words are ``percent`` of a document's words or more."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5, text_col: str = "text") -> DataFrame:
    """Keep the documents that are not contaminated, with all their columns.

    The decision depends on a text alone, so equal texts stay or go together.
    """
    digest = F.md5(F.col(text_col).cast("string"))
    found = benchmark_overlap(docs.select(digest.alias("digest"), F.col(text_col).alias("text")), benchmark, ("digest",))
    name = unused_name(docs, "digest")
    bad = staged(found.where(is_contaminated(percent)).select(F.col("digest").alias(name)).distinct(), "contaminated")
    return docs.join(bad, digest == F.col(name), "left_anti")
