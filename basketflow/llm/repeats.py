"""Removing word spans that repeat anywhere in a corpus.

A window is a number of words in a row in one text (35 by default); it repeats
if the same words start anywhere else, in the same text too. Every word of
every repeated window goes.

1. Every text is cut into blocks of half a window, one after the other. These
   anchors are the index. Each window holds a whole anchor, so a repeated one
   holds an anchor that also starts elsewhere.
2. All rolling windows of a block's length are probed against the anchors.
3. Hits are extended: the full windows around them are compared with each
   other by 64-bit hashes, which finds exactly those that repeat.

For 2 and 3, hashes of many texts are packed and dealt by value. A hash that
occurs often in a pack is sent once, so no value gathers more than one entry
per pack in one task. Texts are known by a digest; equal texts count as so many
occurrences and share their result. Input should come from stored tables, whose
rows are read in the same order when a lost task is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.bits import among
from basketflow.llm.staging import staged
from basketflow.llm.words import scan_words

WINDOW = 35
# Words that one pack covers, and bytes of text whose hashes one share holds.
PACK_WORDS = 1 << 20
SHARE_BYTES = 1 << 24

_PACK = "pack long, share int, hashes binary, places binary, marks binary, texts array<binary>, bounds binary"


def _planes(values: np.ndarray) -> bytes:
    """Ascending numbers as differences, byte by byte, which compresses well."""
    steps = np.diff(values, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.int64)


def _pack(number: int, texts: list, counts: list, places: list, hashes: list, marks: list | None, shares: int,
          exact: bool) -> Iterator[dict]:
    """Rows of one pack: its texts, windows known to repeat, and one row per share."""
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(order))) > 1
    repeated = np.sort(places[order[np.repeat(many, np.diff(np.append(first, len(order))))]])
    base = {"pack": number, "share": -1, "hashes": None, "marks": None, "texts": None, "bounds": None}
    yield base | {"places": _planes(repeated), "texts": texts,
                  "bounds": np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64).tobytes()}
    send = np.sort(order[first])
    flags = np.zeros(len(hashes), dtype=np.uint8)
    flags[order[first[many]]] = 1
    if marks is None:
        flags |= 2
    else:
        flags |= np.concatenate(marks).astype(np.uint8) << 1
        # An anchor among equal hashes counts for the one that is sent.
        anchors = np.logical_or.reduceat((flags[order] & 2) > 0, first) if len(first) else np.zeros(0, bool)
        flags[order[first]] |= anchors.astype(np.uint8) << 1
    value = hashes[send]
    share = ((value >> np.uint64(32)) % np.uint64(shares)).astype(np.int32)
    by = np.argsort(share, kind="stable")
    edges = np.searchsorted(share[by], np.arange(shares + 1))
    for s in np.flatnonzero(np.diff(edges)):
        own = send[by[edges[s]:edges[s + 1]]]
        keys = hashes[own]
        yield base | {"share": int(s), "places": _planes(places[own]), "marks": flags[own].tobytes(),
                      "hashes": (keys if exact else keys.astype(np.uint32)).tobytes()}


def _near_hits(hits: np.ndarray, n: int, window: int, block: int) -> np.ndarray:
    """Which of ``n`` words start a window that holds one of the hit blocks."""
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, np.maximum(hits - (window - block), 0), 1)
    np.add.at(edge, np.minimum(hits + 1, n), -1)
    return np.cumsum(edge[:n]) > 0


def _windows(batches: Iterator[pa.RecordBatch], window: int, block: int, shares: int,
             extend: bool) -> Iterator[pa.RecordBatch]:
    """Packs of window hashes: all blocks, or only whole windows around hits."""
    schema = pa.schema([("pack", pa.int64()), ("share", pa.int32()), ("hashes", pa.binary()), ("places", pa.binary()),
                        ("marks", pa.binary()), ("texts", pa.list_(pa.binary())), ("bounds", pa.binary())])
    task = TaskContext.get().partitionId() << 32
    held: tuple[list, ...] = ([], [], [], [], [])
    words = number = 0

    def flush() -> Iterator[pa.RecordBatch]:
        if held[2]:
            marks = None if extend else held[4]
            for row in _pack(task + number, *held[:4], marks, shares, extend):
                yield pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for found in scan_words(batch["text"]):
            n = len(found.counts)
            first, hashes = found.windows(window if extend else block)
            if extend:
                wanted = np.zeros(len(found.hashes), dtype=bool)
                for i, hits in enumerate(batch["places"].slice(found.row, n).to_pylist()):
                    a, b = found.bounds[i], found.bounds[i + 1]
                    wanted[a:b] = _near_hits(_from_planes(hits), b - a, window, block)
                near = wanted[first]
                first, hashes = first[near], hashes[near]
            held[0].extend(batch["digest"].slice(found.row, n).to_pylist())
            held[1].append(found.counts)
            held[2].append(first + words)
            held[3].append(hashes)
            start = np.repeat(found.bounds[:-1], found.counts)
            held[4].append((first - start[first]) % block == 0)
            words += len(found.hashes)
            if words >= PACK_WORDS:
                yield from flush()
                held, words, number = ([], [], [], [], []), 0, number + 1
    yield from flush()


def _match(share: pa.Table, exact: bool) -> pa.Table:
    """Windows of a share whose hash occurs more than once, one of them an anchor."""
    hashes = np.concatenate([np.frombuffer(h.as_py(), np.uint64 if exact else np.uint32) for h in share["hashes"]])
    marks = np.concatenate([np.frombuffer(m.as_py(), np.uint8) for m in share["marks"]])
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(order)))
    flags = np.bitwise_or.reduceat(marks[order], first)
    hit = np.zeros(len(order), dtype=bool)
    hit[order] = np.repeat(((n > 1) | (flags & 1 > 0)) & (flags & 2 > 0), n)
    packs, places, at = [], [], 0
    for pack, data in zip(share["pack"].to_pylist(), share["places"]):
        own = _from_planes(data.as_py())
        found = own[hit[at:at + len(own)]]
        at += len(own)
        if len(found):
            packs.append(pack)
            places.append(_planes(found))
    return pa.table({"pack": pa.array(packs, pa.int64()), "places": pa.array(places, pa.binary()),
                     "texts": pa.nulls(len(packs), pa.list_(pa.binary())), "bounds": pa.nulls(len(packs), pa.binary())})


def _by_text(pack: pa.Table) -> pa.Table:
    """The places found in a pack, per text and counted from its start."""
    found = np.unique(np.concatenate([_from_planes(p.as_py()) for p in pack["places"]]))
    head = next(i for i, t in enumerate(pack["texts"]) if t.is_valid)
    texts, bounds = pack["texts"][head].as_py(), np.frombuffer(pack["bounds"][head].as_py(), np.int64)
    cuts = np.searchsorted(found, bounds)
    hit = np.flatnonzero(np.diff(cuts))
    return pa.table({"digest": pa.array([texts[i] for i in hit], pa.binary()),
                     "places": pa.array([_planes(found[cuts[i]:cuts[i + 1]] - bounds[i]) for i in hit], pa.binary())})


def _repeated(texts: DataFrame, window: int, block: int, shares: int, extend: bool) -> DataFrame:
    """``digest`` and ``places`` of texts in which some windows' hashes repeat."""
    packs = texts.mapInArrow(partial(_windows, window=window, block=block, shares=shares, extend=extend), _PACK)
    columns = "pack long, places binary, texts array<binary>, bounds binary"
    # Text lists take part in the same shuffle, each in a share of its own.
    dealt = packs.withColumn("deal", F.when(F.col("share") < 0, -1 - F.col("pack")).otherwise(F.col("share")))
    answers = staged(dealt.groupBy("deal").applyInArrow(lambda share: _answer(share, extend), columns), "answers")
    found = answers.groupBy("pack").applyInArrow(lambda pack: _by_text(pack), "digest binary, places binary")
    return staged(found.groupBy("digest").agg(F.first("places").alias("places")), "places")


def _answer(share: pa.Table, exact: bool) -> pa.Table:
    if share["share"][0].as_py() < 0:
        return share.select(["pack", "places", "texts", "bounds"])
    return _match(share, exact)


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Adds word counts and the text of the words outside repeated windows."""
    for batch in batches:
        for found in scan_words(batch["text"]):
            n = len(found.counts)
            rows = batch.slice(found.row, n)
            gone = np.zeros(len(found.hashes) + 1, dtype=np.int64)
            for i, places in enumerate(rows["places"].to_pylist()):
                if places:
                    first = _from_planes(places) + found.bounds[i]
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + window, -1)
            keep = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            text = found.text_of()[keep]
            size = found.ends[keep] - found.starts[keep]
            last = np.ones(len(keep), dtype=bool)
            last[:-1] = text[1:] != text[:-1]
            out = np.concatenate([[0], np.cumsum(size + ~last)])
            source = np.arange(out[-1]) + np.repeat(found.starts[keep] - out[:-1], np.diff(out))
            data = found.data[np.minimum(source, len(found.data) - 1)] if len(keep) else np.zeros(0, np.uint8)
            data[out[1:][~last] - 1] = 32
            bounds = out[np.searchsorted(text, np.arange(n + 1))]
            kept = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())])
            removed = found.counts - np.bincount(text, minlength=n)
            yield pa.record_batch([*rows.columns[:-2], pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64()),
                                   kept.cast(pa.string())],
                                  names=[*batch.schema.names[:-2], "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of windows that occur more than once.

    Words are what stands between ASCII white space, unchanged. Returns one row per
    document: the id, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by single spaces. Windows are judged on the input, not on what is left. A
    null text has no words.
    """
    spark = docs.sparkSession
    block = (window + 1) // 2
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(64, -(-size // SHARE_BYTES))

    hits = _repeated(texts.select("digest", "text"), window, block, shares, extend=False)
    inside = among(F.col("digest"), hits)
    around = texts.where(inside).join(hits, "digest").select("digest", "text", "places")
    repeats = _repeated(around, window, block, shares, extend=True)

    inside = among(F.col("digest"), repeats)
    none = F.lit(None).cast("binary")
    marked = (texts.where(inside).join(repeats, "digest", "left").select("id", "text", "places")
              .unionByName(texts.where(~inside).select("id", "text", none.alias("places"))))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return marked.select("id", "text", "places").mapInArrow(
        partial(_kept_words, window=window), f"id {kind}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)
