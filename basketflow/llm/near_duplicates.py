"""Near-duplicate documents by MinHash banding, confirmed on whole shingle sets.

1. Every text becomes its set of word shingles. Equal sets are one class from
   here on, however many copies there are.
2. A class gets the minima of many universal hashes over its set. Groups of
   minima (bands) are hashed; classes that share a band are candidates. Each
   one is linked to the smallest of its band only, and the components of those
   links are clusters that hold all candidate pairs.
3. Inside a cluster, signatures rule out distant pairs and the whole sets
   decide about the others. A cluster larger than a task should hold is cut
   into parts, and every two parts meet in one task. Tasks return links that
   connect what belongs together, not all pairs.
4. The components of the confirmed links are the groups.

The number of bands follows from the threshold, so that a pair right at it is
missed with a probability under one in ten thousand, and closer pairs far more
rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.bits import among
from basketflow.llm.components import connected_components
from basketflow.llm.staging import staged, unused_name
from basketflow.llm.words import mix, scan_words

HASHES = 256
# Shingles of one part of a cluster that a task compares.
PART_SHINGLES = 1 << 21

_FACTORS = (mix(np.arange(1, HASHES + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(HASHES + 1, 2 * HASHES + 1)) >> np.uint64(32)).astype(np.uint32)


def band_rows(threshold: float) -> int:
    """Minima per band: the most that keep the chance to miss a pair at the
    threshold under 1 in 10,000."""
    fits = [r for r in range(1, 17) if (1 - threshold ** r) ** (HASHES // r) < 1e-4]
    return max(fits, default=1)


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of ``HASHES`` universal hashes per set; sets must not be empty."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(x * a + b, bounds[:-1]) for a, b in zip(_FACTORS, _SHIFTS)], axis=1)


def _sets(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles per text, sorted within each text, with new bounds."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    first = np.ones(len(shingles), dtype=bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[first], np.searchsorted(text[first], np.arange(len(bounds)))


def _bytes_rows(matrix: np.ndarray) -> pa.Array:
    """One binary value per matrix row."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix.tobytes())]).cast(pa.binary())


def _sketch(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in scan_words(batch.column(1), lower=True):
            shingles, bounds = _sets(*found.shingles(words))
            sizes = np.diff(bounds)
            ids = batch.column(0).slice(found.row, len(sizes))
            full = np.flatnonzero(sizes)
            part = np.concatenate([bounds[full], bounds[-1:]])
            signs = np.zeros((len(sizes), HASHES), dtype=np.uint32)
            digest = np.zeros((len(sizes), 2), dtype=np.uint64)
            if len(full):
                signs[full] = _signatures(shingles, part)
                for i, x in enumerate((shingles, mix(shingles + np.uint64(1)))):
                    digest[full, i] = np.add.reduceat(x, part[:-1])
            bands = signs[:, :HASHES // rows * rows].reshape(len(sizes), -1, rows)
            keys = np.zeros(bands.shape[:2], dtype=np.uint64)
            for i in range(rows):
                keys = mix(keys * np.uint64(31) + bands[:, :, i] + np.uint64(i + 1))
            keys = mix(keys + np.arange(keys.shape[1], dtype=np.uint64))
            yield pa.record_batch({
                "id": ids, "n_shingles": pa.array(sizes, pa.int64()), "digest": _bytes_rows(digest),
                "signature": _bytes_rows(signs.astype(np.uint8)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sizes) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel().view(np.int64)))})


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Keeps the first columns and turns the last one, the text, into its set."""
    for batch in batches:
        for found in scan_words(batch.column(batch.num_columns - 1), lower=True):
            shingles, bounds = _sets(*found.shingles(words))
            n = len(bounds) - 1
            columns = {f.name: batch.column(i).slice(found.row, n) for i, f in enumerate(batch.schema)}
            *names, _ = columns
            yield pa.record_batch({k: columns[k] for k in names} | {"shingles": pa.Array.from_buffers(
                pa.binary(), n, [None, pa.py_buffer((bounds * 8).astype(np.int32).tobytes()), pa.py_buffer(shingles.tobytes())])})


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect all documents of a group whose sets are alike enough.

    Where the group is a meeting of two parts, documents of the same part are
    compared in the part's own group.
    """
    group = group.combine_chunks()
    ids = group["id"].to_numpy()
    part = group["part"].to_numpy()
    order = np.lexsort((ids, part))
    ids, part = ids[order], part[order]
    sets = [np.frombuffer(group["shingles"][int(i)].as_py(), dtype=np.uint64) for i in order]
    signs = np.stack([np.frombuffer(group["signature"][int(i)].as_py(), dtype=np.uint8) for i in order])
    sizes = np.array([len(s) for s in sets])
    flat, bounds = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    met = part[0] != part[-1]
    share = percent / 100
    # Equal minima expected at the threshold, less six standard deviations.
    enough = HASHES * share - 6 * (HASHES * share * (1 - share)) ** 0.5
    label = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        other = label[i + 1:] != label[i]
        if met:
            other &= part[i + 1:] != part[i]
        other &= (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i]))
        near = np.flatnonzero(other) + i + 1
        if len(near):
            near = near[np.count_nonzero(signs[near] == signs[i], axis=1) >= enough]
        if not len(near):
            continue
        n = sizes[near]
        starts = np.concatenate([[0], np.cumsum(n)[:-1]])
        values = flat[np.arange(n.sum()) + np.repeat(bounds[near] - starts, n)]
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        both = np.add.reduceat((sets[i][at] == values).astype(np.int64), starts)
        for j in near[100 * both >= percent * (sizes[i] + n - both)]:
            if label[j] != label[i]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by
    ``percent`` of their union or more, directly or through others.

    ASCII letters are lower-cased; words are what stands between ASCII white
    space. A text of fewer words is one shingle; a text without words, or a
    null one, has none and is in a group of its own. Returns one row per input
    row: the id, ``n_shingles`` (set size), ``component_id`` (smallest id of the
    group) and ``kept`` (true for the row of that id). Rows with a null id are
    compared with nothing and kept, with a null ``component_id``. Ids are
    integers; rows that repeat one are in one group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = staged(texts.mapInArrow(
        partial(_sketch, words=words, rows=band_rows(percent / 100)),
        "id long, n_shingles long, digest binary, signature binary, bands array<long>"), "sketches")
    known = sketches.where("id is not null and n_shingles > 0")
    classes = staged(known.groupBy("digest").agg(F.min("id").alias("class")), "classes")
    copies = known.select("id", "digest").join(classes, "digest").select(F.col("id").alias("u"), F.col("class").alias("v"))
    leaders = known.join(classes, "digest").where("id = class").dropDuplicates(["id", "digest"])
    banded = leaders.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("id").alias("v"), F.max("id").alias("most"))
              .where("v < most").select("band", "v"))
    clusters = connected_components(banded.join(shared, "band").select(F.col("id").alias("u"), "v"))

    members = leaders.select("id", "n_shingles", "digest", "signature").join(clusters.withColumnRenamed("node", "id"), "id")
    members = staged(members, "members")
    parts = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    placed = members.join(parts, "component").select(
        "id", "component", "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "signature")
    sets = (placed.join(texts.where(among(F.col("id"), members)), "id").select("id", "component", "parts", "part", "signature", "text")
            .mapInArrow(partial(_shingle_sets, words=words),
                        "id long, component long, parts int, part int, signature binary, shingles binary"))
    meetings = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "part", "signature", "shingles", "component",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    links = meetings.groupBy("component", "low", "high").applyInArrow(
        lambda group: _links(group, percent), "u long, v long")

    groups = connected_components(links.unionByName(copies))
    found = sketches.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest id stays. Rows that repeat an id are documents of
    their own. Rows with a null id, and documents without words, all stay.
    """
    named = F.col(id_col).isNotNull()
    if not docs.where(named).groupBy(id_col).count().where("count > 1").isEmpty():
        # Rows get keys of their own, in the order of their ids.
        key = unused_name(docs, f"{id_col}_row")
        rows = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(id_col, key)
        rows = staged(rows.withColumn(key, F.when(named, F.monotonically_increasing_id())), "keyed")
        return drop_near_duplicates(rows, words, percent, key, text_col).drop(key)
    groups = staged(near_duplicate_groups(docs, words, percent, id_col, text_col), "groups")
    ids = groups.where(F.col(id_col).isNotNull())
    dropped = ids.where("not kept").select(id_col).distinct()
    known, near = docs.where(F.col(id_col).isNotNull()), among(F.col(id_col).cast("long"), dropped)
    kept = known.where(~near).unionByName(
        known.where(near).join(dropped, id_col, "left_anti").select(*docs.columns))
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
