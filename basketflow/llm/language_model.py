"""Stupid-backoff scores of documents under the n-grams of the whole corpus.

1. Documents are dealt into packs by hash. A pack sends each distinct n-gram's
   hash once, with its count, to the range of hashes that the n-gram is in.
2. Each range adds the counts up: this is the n-gram count table, partitioned
   by hash. It answers every pack with the totals of what that had sent.
3. A pack joins the totals to the n-grams of its texts and sums up per document.

A very common n-gram costs one entry per pack. A document is no evidence for
itself: its own n-grams are taken off the totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.mixing import word_count
from basketflow.llm.words import Words, scan_words

ORDER = 3
BACKOFF = 0.4
# Bytes of text in a pack, and as many packs as ranges of hashes.
PACK_BYTES = 1 << 23
# Hashes are most of what is sent. With ten trillion n-grams, one in 7,000 shares its hash of 56 bits.
HASH_BITS = 56


def _pack_bytes(values: np.ndarray) -> bytes:
    """Byte by byte, so that high bytes, mostly zero, compress well."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _unpack_bytes(data: bytes, kind: type) -> np.ndarray:
    width, planes = np.dtype(kind).itemsize, zstandard.ZstdDecompressor().decompress(data)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _words(texts: pa.ChunkedArray) -> Words:
    """The hashes of all words of a pack, and each text's first one.

    N-grams are made from these one order at a time, since all together take much memory.
    """
    parts = [(found.hashes, found.counts) for found in scan_words(texts.combine_chunks())]
    hashes, counts = (np.concatenate([*x, np.zeros(0, kind)]) for x, kind in zip(zip(*parts), (np.uint64, np.int64)))
    none = np.zeros(0, np.int64)
    return Words(0, np.concatenate([[0], np.cumsum(counts)]), none, none, hashes, none, none)


def _windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all n-grams, and their hashes of ``HASH_BITS`` bits."""
    first, hashes = words.windows(n)
    return first, hashes >> np.uint64(64 - HASH_BITS)


def _count(pack: pa.Table, order: int, ranges: int) -> pa.Table:
    """Distinct n-grams of a pack with their counts, one row per range of hashes."""
    rows, words = [], _words(pack["text"])
    for n in range(1, order + 1):
        values, counts = np.unique(_windows(words, n)[1], return_counts=True)
        of = ((values >> np.uint64(HASH_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(of, np.arange(ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[r], cuts[r + 1])
            rows.append({"pack": pack["pack"][0].as_py(), "n": n, "range": int(r),
                         "hashes": _pack_bytes(np.diff(values[part], prepend=np.uint64(0))),
                         "counts": _pack_bytes(counts[part].astype(np.uint32))})
    return pa.Table.from_pylist(rows, pa.schema([("pack", pa.int64()), ("n", pa.int32()), ("range", pa.int64()),
                                                 ("hashes", pa.binary()), ("counts", pa.binary())]))


def _total(entries: pa.Table) -> pa.Table:
    """Answers each pack with the corpus counts of its n-grams in one range."""
    hashes = [np.cumsum(_unpack_bytes(h.as_py(), np.uint64), dtype=np.uint64) for h in entries["hashes"]]
    counts = np.concatenate([_unpack_bytes(c.as_py(), np.uint32) for c in entries["counts"]])
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(which, weights=counts)[which].astype(np.uint64)
    cuts = np.cumsum([0, *map(len, hashes)])
    return pa.table({"pack": entries["pack"], "n": entries["n"], "range": entries["range"],
                     "totals": pa.array([_pack_bytes(totals[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _own_counts(text: np.ndarray, which: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    order = np.lexsort((which, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (which[order][1:] != which[order][:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(order)))
    own = np.empty(len(order), dtype=np.int64)
    own[order] = np.repeat(n, n)
    return own


def _score(pack: pa.Table, answers: pa.Table, order: int, backoff: float, corpus_words: int) -> pa.Table:
    """Sum of the words' log scores per document of a pack."""
    answers = answers.sort_by([("n", "ascending"), ("range", "ascending")])
    found = _words(pack["text"])
    text, words = found.text_of().astype(np.int32), found.counts
    rest = np.maximum(corpus_words - words[text], 1).astype(np.float64)
    # Counts elsewhere of the n-gram that ends at each word; 0 where a text has no such n-gram.
    elsewhere = np.zeros((order, len(text)))
    for n in range(1, order + 1):
        first, hashes = _windows(found, n)
        if len(first):
            own = answers.filter(pc.equal(answers["n"], n))
            totals = np.concatenate([_unpack_bytes(t.as_py(), np.uint64) for t in own["totals"]]).astype(np.int64)
            which = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
            elsewhere[n - 1, first + n - 1] = totals[which] - _own_counts(text[first], which)
    # A word that is nowhere else counts as half a word.
    score = np.log(np.maximum(elsewhere[0], 0.5) / rest) + (order - 1) * np.log(backoff)
    for n in range(2, order + 1):
        before = np.concatenate([[0.0], elsewhere[n - 2, :-1]])
        seen = (elsewhere[n - 1] > 0) & (before > 0)
        score[seen] = np.log(elsewhere[n - 1][seen] / before[seen]) + (order - n) * np.log(backoff)
    return pa.table({"id": pack["id"], "n_words": pa.array(words, pa.int64()),
                     "log_score": pa.array(np.bincount(text, weights=score, minlength=len(pack)))})


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every document by the n-grams of all the others.

    A word scores the count of the longest n-gram that ends at it and occurs in
    other documents, over the count of that n-gram without its last word; each
    step to a shorter one costs the factor ``backoff``. A single word scores its share of
    all words. Words are what stands between ASCII white space.

    Returns one row per document: the id, ``n_words``, ``log_score`` (the sum of
    the words' natural logarithms) and ``mean_log_score``, null without words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size, words = texts.agg(F.sum(F.octet_length("text")), F.sum(word_count("text"))).first()
    packs = (size or 0) // PACK_BYTES + 1
    packed = texts.withColumn("pack", F.pmod(F.xxhash64("id", "text"), F.lit(packs)))
    counts = packed.groupBy("pack").applyInArrow(
        lambda pack: _count(pack, order, packs), "pack long, n int, range long, hashes binary, counts binary")
    totals = counts.groupBy("n", "range").applyInArrow(_total, "pack long, n int, range long, totals binary")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    scored = packed.groupBy("pack").cogroup(totals.groupBy("pack")).applyInArrow(
        lambda pack, answers: _score(pack, answers, order, backoff, words or 0),
        f"id {kind}, n_words long, log_score double")
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
