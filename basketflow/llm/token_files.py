"""Token ids in binary shard files with constant-time access by document key.

A shard file holds, in ascending order of keys:

- the raw ids of its documents one after the other, little-endian, two bytes
  each where the vocabulary allows and four otherwise;
- the keys and the bounds of the documents' ids;
- a minimal perfect hash from keys to documents, with a stored fingerprint per
  key that tells strangers apart;
- a JSON footer with the place of each section, its length, and ``MAGIC``.

Keys are ranges of the whole table, so that a reader picks the shard from the
list of shards and needs one look into its index. Tasks write under names of
their own and Spark keeps the list of files that count, so repeated or lost
tasks leave no wrong rows. Files are written through ``pyarrow.fs`` to the
shared work folder, which can be a mounted, HDFS or object store path.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.perfect_hash import PerfectHash
from basketflow.llm.staging import new_folder, staged
from basketflow.llm.tokens import text_encoder
from basketflow.llm.words import mix

MAGIC = b"TOKENIDS"
# Bytes of text that a shard holds, about.
SHARD_BYTES = 1 << 25
# Bytes of ids that a reader takes at a time.
_READ_BYTES = 1 << 24

_SHARDS = "path string, first_key long, last_key long, n_docs long, n_ids long"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype("<u4")


def _index(keys: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
    """The perfect hash over distinct keys: per number, a fingerprint and the first document."""
    distinct, first = np.unique(keys[known], return_index=True)
    table = PerfectHash.build(distinct.view(np.uint64))
    order = np.argsort(table.numbers(distinct.view(np.uint64)))
    return {"sizes": table.sizes.astype("<i8"), "words": table.words,
            "fingerprints": _fingerprints(distinct[order]),
            "documents": np.flatnonzero(known)[first[order]].astype("<i8")}


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one shard from documents in order of their keys."""
    encoder = text_encoder(tokenizer)
    kind = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    keys, known, counts, out = [], [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            path = f"{folder}/ids-{uuid.uuid4().hex}.bin"
            system, local = _located(path)
            system.create_dir(local.rpartition("/")[0])
            out = system.open_output_stream(local)
        for ids, bounds in encoder.encode(batch["text"]):
            out.write(np.insert(ids.astype(kind), bounds[1:], kind.type(end_id)).tobytes())
            counts.append(np.diff(bounds) + 1)
        keys.append(batch["key"].fill_null(0).to_numpy())
        known.append(batch["key"].is_valid().to_numpy(zero_copy_only=False))
    if out is None:
        return
    keys, known, counts = (np.concatenate(x) for x in (keys, known, counts))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at, sections = int(bounds[-1]) * kind.itemsize, {}
    for name, values in {"keys": keys.astype("<i8"), "known": np.packbits(known), "bounds": bounds.astype("<i8"),
                         **_index(keys, known)}.items():
        out.write(values.tobytes())
        sections[name] = [at, len(values), values.dtype.str]
        at += values.nbytes
    footer = json.dumps({"ids": kind.str, "n_docs": len(keys), "sections": sections}).encode()
    out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
    out.close()
    real = keys[known]
    yield pa.record_batch({
        "path": pa.array([path]), "first_key": pa.array([real[0] if len(real) else None], pa.int64()),
        "last_key": pa.array([real[-1] if len(real) else None], pa.int64()),
        "n_docs": pa.array([len(keys)], pa.int64()), "n_ids": pa.array([int(bounds[-1])], pa.int64())})


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all texts and write them to shard files; returns the list of shards.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    can read. Each document's ids are followed by ``end_id``; a null text has
    only that. Keys are integers; documents that share one all stay and lie
    side by side. Those without a key come first and can't be looked up.

    The list has one row per shard: ``path``, ``first_key``, ``last_key``,
    ``n_docs``, ``n_ids`` and ``start``, the number of ids in all shards before.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The text's hash lets a key with very many documents reach over several shards.
    ordered = texts.withColumn("part", F.xxhash64("text")).repartitionByRange(
        size // SHARD_BYTES + 1, "key", "part").sortWithinPartitions("key", "part")
    folder = new_folder(docs, "token-files")
    shards = staged(ordered.mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), _SHARDS),
                    "shards")
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "last_key").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """One shard file, of which only the parts asked for are read."""

    def __init__(self, path: str) -> None:
        system, local = _located(path)
        self._file = system.open_input_file(local)
        size = self._file.size()
        tail = self._file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(tail[:8], "little")
        self._footer = json.loads(self._file.read_at(length, size - 16 - length))
        self.kind = np.dtype(self._footer["ids"])
        self._table: PerfectHash | None = None

    def _section(self, name: str, first: int = 0, count: int | None = None) -> np.ndarray:
        at, n, kind = self._footer["sections"][name]
        width = np.dtype(kind).itemsize
        return np.frombuffer(self._file.read_at(width * (n - first if count is None else count), at + first * width), kind)

    def _ids(self, first: int, last: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self._file.read_at((last - first) * width, first * width), self.kind)

    def find(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key: none, one, or several."""
        if self._table is None:
            self._table = PerfectHash(self._section("sizes"), self._section("words"))
        wanted = np.array([key], dtype=np.int64)
        number = int(self._table.numbers(wanted.view(np.uint64))[0])
        if number < 0 or self._section("fingerprints", number, 1)[0] != _fingerprints(wanted)[0]:
            return []
        row, found = int(self._section("documents", number, 1)[0]), []
        while row < self._footer["n_docs"] and self._section("keys", row, 1)[0] == key:
            found.append(self._ids(*self._section("bounds", row, 2)))
            row += 1
        return found

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Keys, which of them are real, bounds and ids of consecutive documents, a portion at a time."""
        keys, bounds = self._section("keys"), self._section("bounds")
        known = np.unpackbits(self._section("known"), count=len(keys)).astype(bool)
        row, most = 0, _READ_BYTES // self.kind.itemsize
        while row < len(keys):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
            yield keys[row:end], known[row:end], bounds[row:end + 1], self._ids(bounds[row], bounds[end])
            row = end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            for keys, known, bounds, ids in TokenFile(path).documents():
                wide = memoryview(ids.astype("<u4")).cast("B")
                cuts = ((bounds - bounds[0]) * 4).tolist()
                yield pa.record_batch({
                    "key": pa.array(keys, mask=~known), "start": pa.array(bounds[:-1] + start),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids_crc32": pa.array([zlib.crc32(wide[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())})


def token_file_contents(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What the files of :func:`write_token_files` hold, read back from them.

    One row per document: the key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as four-byte integers.
    """
    n = max(1, shards.count())
    return (shards.select("path", "start").repartition(n)
            .mapInArrow(_read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", id_col))


def find_documents(shards: DataFrame, key: int) -> list[np.ndarray]:
    """Ids of the documents with this key, from the shards whose range holds it."""
    near = shards.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("path").collect()
    return [ids for row in near for ids in TokenFile(row["path"]).find(key)]
