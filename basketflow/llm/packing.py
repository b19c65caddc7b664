"""Packing tokenised documents into training sequences with little padding.

1. Texts are encoded and stored once, cut only where one is longer than a sequence.
2. :mod:`basketflow.llm.packing_plan` turns the number of documents per length,
   which is all that reaches the driver, into runs of places.
3. Documents are numbered within their length, over all tasks, and the plan tells
   each number its place.

Numbering deals documents out in ranges of (length, random part), so a length
that very many documents share is spread over tasks. Only row numbers and
lengths move between tasks for it, not the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.packing_plan import Plan, packing_plan
from basketflow.llm.staging import staged
from basketflow.llm.word_tokens import word_encoder

# Tokens of a sequence.
CAPACITY = 2048
# Documents that are numbered in one task, about.
_RANGE_ROWS = 1 << 21


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text and ``end_id`` after them, in pieces of at most ``capacity``."""
    encoder = word_encoder(tokenizer)
    for batch in batches:
        row = 0
        for ids, bounds in encoder.encode(batch["text"]):
            ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            parts = -(-sizes // capacity)
            text = np.repeat(np.arange(len(sizes)), parts)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            edges = np.append(bounds[text] + start, len(ids))
            data = pa.py_buffer(ids.tobytes())
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(text + row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(np.diff(edges)),
                "ids": pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer((edges * 4).astype("<i4").tobytes()), data])})
            row += len(sizes)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text; returns stored pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level tokenizer file that every executor
    can read. Each text's ids are followed by ``end_id``, so an empty or null
    text is one token. Rows that repeat another one are documents of their own.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` (four little-endian bytes each) and ``row``, a unique number.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity),
                              f"id {kind}, piece int, start long, length long, ids binary")
    return staged(pieces.withColumnRenamed("id", id_col).withColumn("row", F.monotonically_increasing_id()), "pieces")


def _numbered(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Number the rows of each length within this range."""
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        length = batch["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
        yield pa.record_batch({"row": batch["row"], "length": batch["length"], "range": batch["range"],
                               "number": pa.array(number + seen[length])})
        seen += np.bincount(length, minlength=capacity + 1)


def _placed(batches: Iterator[pa.RecordBatch], plan: Plan, keys: np.ndarray, before: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look every number up in the plan; ``before`` counts a length's rows in earlier ranges."""
    for batch in batches:
        length, key = batch["length"].to_numpy(), (batch["length"].to_numpy() << 32) + batch["range"].to_numpy()
        sequence, offset = plan.place(length, batch["number"].to_numpy() + before[np.searchsorted(keys, key)])
        yield pa.record_batch({"row": batch["row"], "sequence_id": pa.array(sequence), "offset": pa.array(offset)})


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """A place for every one of the :func:`token_pieces`, in as few sequences as the plan finds.

    Returns ``row``, ``sequence_id`` (from 0) and ``offset``, the tokens before it there.
    """
    ranges = pieces.count() // _RANGE_ROWS + 1
    ranged = (pieces.select("row", "length").withColumn("part", F.xxhash64("row"))
              .repartitionByRange(ranges, "length", "part").withColumn("range", F.spark_partition_id()))
    numbered = staged(ranged.mapInArrow(partial(_numbered, capacity=capacity), "row long, length long, range int, number long"),
                      "numbered")
    # A range ends within one length, so there are at most as many rows here as lengths and ranges together.
    counts = np.array(numbered.groupBy("length", "range").count().collect(), np.int64).reshape(-1, 3)
    counts = counts[np.lexsort((counts[:, 1], counts[:, 0]))]
    length, n = counts[:, 0], counts[:, 2]
    before = np.cumsum(n) - n
    plan = packing_plan(np.bincount(length, weights=n, minlength=capacity + 1).astype(np.int64))
    return numbered.mapInArrow(
        partial(_placed, plan=plan, keys=(length << 32) + counts[:, 1], before=before - before[np.searchsorted(length, length)]),
        "row long, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """Training sequences: ``sequence_id``, ``ids`` of its documents one after the other (four
    bytes each) and ``lengths``, how many tokens each of them has."""
    held = pieces.select("row", "length", "ids").join(places, "row")
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return held.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts.ids, X'', (a, b) -> concat(a, b))").alias("ids"),
        F.col("parts.length").alias("lengths"))
