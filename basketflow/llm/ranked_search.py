"""The best documents for each of many queries, ranked by the words they share.

A document's score is a sum over the query's terms: how rare the term is, times
how much of the document it makes up. That is an inner product of sparse vectors,
for which every task keeps its documents in ball trees (:mod:`basketflow.llm.ball_tree`)
and leaves out parts whose bound is below the best scores that it already has.
All scores are exact whole numbers, so results don't depend on how rows are dealt.

1. Texts are read once: the counts of those terms that any query has are stored.
2. Totals over all documents give the weight of each of these terms.
3. Each task searches its documents for every query, and the best of all tasks
   are ranked, first within portions and then together.

Queries go to every task, so they are taken in blocks of a limited size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.ball_tree import BallTree
from basketflow.llm.staging import staged
from basketflow.llm.words import ALPHANUMERIC, scan_words

# Bytes of query texts in a block, about, and numbers that a tree holds at most.
BLOCK_BYTES = 1 << 18
_TREE_CELLS = 1 << 23
_PORTIONS = 256
_LAST_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of queries: all their terms, sorted by hash, and each query's places among them."""

    terms: np.ndarray
    places: list[np.ndarray]


class Weights(NamedTuple):
    """What scores need to know of all documents."""

    documents: int
    words: int
    weight: np.ndarray


def parse_queries(texts: list[str | None]) -> Queries:
    held = [np.unique(found.hashes[a:b]) for found in scan_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
            for a, b in zip(found.bounds, found.bounds[1:])]
    terms = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]))
    return Queries(terms, [np.searchsorted(terms, h) for h in held])


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words of each document, and how often it has each of ``terms``."""
    for batch in batches:
        for found in scan_words(batch["text"], ALPHANUMERIC, lower=True):
            texts = len(found.bounds) - 1
            place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            known = terms[place] == found.hashes
            pairs, counts = np.unique(found.text_of()[known] * len(terms) + place[known], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(texts + 1) * len(terms)), pa.int32())
            yield pa.record_batch({
                "id": batch["id"].slice(found.row, texts), "n_words": pa.array(found.counts),
                "terms": pa.ListArray.from_arrays(edges, pa.array(pairs % len(terms), pa.int32())),
                "counts": pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32()))})


def _holders(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term occurs."""
    n = np.zeros(terms, np.int64)
    for batch in batches:
        n += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
    yield pa.record_batch({"term": pa.array(np.flatnonzero(n)), "documents": pa.array(n[n > 0])})


def _weights(counted: DataFrame, terms: int) -> Weights:
    """Totals of all documents; one row per term of the queries comes to the driver."""
    n, words = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = np.zeros(terms, np.int64)
    parts = counted.select("terms").mapInArrow(partial(_holders, terms=terms), "term long, documents long")
    for term, documents in parts.groupBy("term").agg(F.sum("documents")).collect():
        holders[term] = documents
    return Weights(n, words, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in holders.tolist()], np.int64))


def _tree(batch: pa.Table, total: Weights) -> BallTree:
    """Documents as rows of what each term would add to their score."""
    terms, counts = (batch[c].combine_chunks() for c in ("terms", "counts"))
    row = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
    n, term, count = batch["n_words"].to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    length = 10 + 90 * n * total.documents // max(total.words, 1)
    rows = np.zeros((len(batch), len(total.weight)))
    rows[row, term] = total.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
    return BallTree(rows)


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, total: Weights, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` documents of a task for each query."""
    most = max(1, _TREE_CELLS // len(queries.terms))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.places]
    for table in _portions(batches, most):
        ids, tree = table["id"].fill_null(_LAST_ID).to_numpy(), _tree(table, total)
        for query, columns in enumerate(queries.places):
            scores, documents = found[query]
            for bound, rows, sums in tree.leaves(columns):
                least = scores[-1] if len(scores) == best else 1
                if bound < least:
                    break
                good = sums >= least
                if good.any():
                    scores, documents = np.concatenate([scores, sums[good]]), np.concatenate([documents, ids[rows[good]]])
                    order = np.lexsort((documents, -scores))[:best]
                    scores, documents = scores[order], documents[order]
            found[query] = scores, documents
    sizes = [len(scores) for scores, _ in found]
    if sum(sizes):
        documents = np.concatenate([d for _, d in found])
        yield pa.record_batch({"query": pa.array(np.repeat(np.arange(len(sizes)), sizes)),
                               "id": pa.array(documents, mask=documents == _LAST_ID),
                               "score": pa.array(np.concatenate([s for s, _ in found]))})


def _portions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Rows of the batches in tables of ``most`` rows; the last one may be smaller."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, most - rows)
            batch = batch.slice(part.num_rows)
            held.append(part)
            rows += part.num_rows
            if rows == most:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _ranked(found: DataFrame, best: int, *within: Column | str) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each item that share a term with it.

    Terms are runs of ASCII letters and digits and of all other characters above
    ASCII; A to Z count as lower case. With N documents that have terms, L terms
    in all of them and d documents that hold a term, the term weighs
    ``floor(1000 * ln((2N + 2) / (2d + 1)))``. A document of n terms that holds it
    t times scores this weight times ``10**9 t // (1000 t + 8 (10 + 90 n N // L))``.

    Document ids are integers; of equal scores the smaller id comes first. Rows
    that repeat another one are documents of their own, those of ``items`` count
    once; two texts with one item id are two queries. Null and empty texts have no terms.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, under the names of the given columns.
    """
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    results = [_search_block(texts, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), best)
               for block in range(blocks)]
    return reduce(DataFrame.unionAll, results).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(texts: DataFrame, asked: DataFrame, best: int) -> DataFrame:
    rows = asked.collect()
    queries = parse_queries([r["text"] for r in rows])
    spark, kind = texts.sparkSession, asked.schema["item"].dataType.simpleString()
    names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], f"query long, item {kind}")
    if not len(queries.terms):
        return names.limit(0).selectExpr("item", "0 as rank", "0L as id", "0L as score")
    counted = staged(texts.mapInArrow(partial(_count_terms, terms=queries.terms),
                                      "id long, n_words long, terms array<int>, counts array<int>"), "term-counts")
    total = _weights(counted, len(queries.terms))
    found = counted.where(F.size("terms") > 0).mapInArrow(
        partial(_search, queries=queries, total=total, best=best), "query long, id long, score long")
    # With very many tasks, each query's finds are thinned out in portions first.
    thinned = _ranked(found.withColumn("portion", F.pmod(F.xxhash64("id"), F.lit(_PORTIONS))), best, "query", "portion")
    return _ranked(thinned, best, "query").join(F.broadcast(names), "query").select("item", "rank", "id", "score")
