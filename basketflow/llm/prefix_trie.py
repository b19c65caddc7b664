"""A trie of how conversations begin: what they share, and where they part.

Every distinct beginning of a conversation is a node. Serving systems that keep the
state of text they have read can reuse it for all conversations below a node.

1. Each turn becomes a pair of hashes, each conversation a row of these.
2. Conversations are dealt out in ranges of their whole rows, so a node's
   conversations lie side by side, in one range or a few neighbouring ones.
3. A range sorts its rows as padded matrices of turn ids. A row opens new nodes
   from the first column on in which it differs from the row before, and sums
   between these openings give every node of a depth at once.
4. Nodes that reach to an end of a range may go on in the next one. Only these are
   put together again, with what the ranges' outermost rows have in common.

A very common conversation is spread over ranges by its ids. One task holds a
conversation's turn ids and lengths (24 bytes a turn), but never its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged
from basketflow.llm.words import mix

# Turns in a range, about, and turns that a matrix is wide.
_RANGE_TURNS = 1 << 20
_COLUMNS = 32

_NODE = ("range int, depth int, key long, parent long, conv long, parent_conv long, n_convs long, n_children long, "
         "n_leaves long, shared_chars long, n_ends long, ends string, first array<long>, chars array<long>, last array<long>")
_KINDS = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (part.split() for part in _NODE.split(", "))])
_SUMS = ("n_convs", "n_children", "n_leaves", "shared_chars", "n_ends")


def conversation_rows(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv``, ``ids`` (two hashes a turn) and ``chars`` (code points a turn).

    Turns are ordered by number, those without one first, and equal numbers by content.
    A null role or text is empty. Repeated rows are repeated turns. Turns without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.struct(
            F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
            F.char_length(text).cast("long").alias("chars")).alias("t"))
    rows = hashed.groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return rows.select("conv", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
                       F.col("t.chars").alias("chars"))


class _Rows:
    """Conversations of a range in order of their turns, then of their ids."""

    def __init__(self, conv: np.ndarray, edges: np.ndarray, ids: np.ndarray, chars: np.ndarray) -> None:
        order = np.argsort(conv, kind="stable")
        length = np.diff(edges)
        blocks = range(0, int(length.max(initial=0)), _COLUMNS)
        # The last columns first: each sort keeps the order that the later ones gave to equal rows.
        for block in reversed(blocks):
            longer = length[order] > block
            rows = order[longer]
            matrix = self._matrix(ids, edges, length, rows, block)
            order = np.concatenate([order[~longer], rows[np.lexsort(matrix.T[::-1])]])
        self.conv, self.length, self.first = conv[order], length[order], edges[:-1][order]
        self.ids, self.chars = ids, np.concatenate([[0], np.cumsum(chars)])
        # Turns that each row shares with the row before; the first row shares nothing that is known here.
        self.shared = np.full(len(order), -1)
        alike = np.arange(1, len(order))
        self.shared[1:] = 0
        for block in blocks:
            alike = alike[(length[order[alike]] > block) & (length[order[alike - 1]] > block)]
            pair = [self._matrix(ids, edges, length, order[rows], block) for rows in (alike, alike - 1)]
            changed = np.logical_or.accumulate((pair[0] != pair[1]).reshape(len(alike), _COLUMNS, 2).any(axis=2), axis=1)
            both = np.minimum(length[order[alike]], length[order[alike - 1]]) - block
            same = np.minimum((~changed).sum(axis=1), both)
            self.shared[alike] += same
            alike = alike[same == _COLUMNS]

    @staticmethod
    def _matrix(ids: np.ndarray, edges: np.ndarray, length: np.ndarray, rows: np.ndarray, block: int) -> np.ndarray:
        """Ids of ``_COLUMNS`` turns from ``block`` on; what ends before is padded with the lowest number."""
        turn = block + np.arange(_COLUMNS)
        at = np.minimum(edges[:-1][rows, None] + turn, len(ids) // 2 - 1)
        padded = np.where((turn < length[rows, None])[..., None], ids.reshape(-1, 2)[at], np.iinfo(np.int64).min)
        return padded.reshape(len(rows), 2 * _COLUMNS)

    def read(self, rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Code points in the first ``turns`` turns of ``rows``."""
        return self.chars[self.first[rows] + turns] - self.chars[self.first[rows]]


def _joined(conv: np.ndarray) -> str:
    return ",".join(map(str, conv.tolist()))


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a range, one depth after the other; those at its ends are parts of nodes."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ids, chars = (table[c].combine_chunks() for c in ("ids", "chars"))
    rows = _Rows(table["conv"].to_numpy(), chars.offsets.to_numpy().astype(np.int64) - chars.offsets[0].as_py(),
                 ids.flatten().to_numpy(), chars.flatten().to_numpy())
    number, n = table["range"][0].as_py(), len(rows.conv)
    following = np.append(rows.shared[1:], -1)
    leaf = following < rows.length
    shared_chars = rows.read(np.arange(n), np.maximum(rows.shared, 0))
    members, key = np.arange(n), np.zeros(n, np.uint64)
    # Of each row's node at the depth before: its key, its smallest id, and whether it may reach into another range.
    above, parent_conv, open_above = np.zeros(n, np.uint64), np.zeros(n, np.int64), np.zeros(n, bool)
    for depth in range(int(rows.length.max()) + 1):
        members = members[rows.length[members] >= depth]
        if depth:
            turn = rows.ids.reshape(-1, 2)[rows.first[members] + depth - 1].view(np.uint64)
            key[members] = mix(key[members] * np.uint64(31) + mix(turn[:, 0] + mix(turn[:, 1])))
        shared, length = rows.shared[members], rows.length[members]
        start = np.flatnonzero(shared < depth)
        before = rows.read(members, np.full(len(members), max(depth - 1, 0)))
        sums = {"n_convs": np.ones(len(members)), "n_children": (length > depth) & (shared <= depth), "n_leaves": leaf[members],
                "shared_chars": np.where(shared >= depth, shared_chars[members] - before, 0), "n_ends": length == depth}
        found = {k: np.add.reduceat(v.astype(np.int64), start) for k, v in sums.items()}
        conv = np.minimum.reduceat(rows.conv[members], start)
        own, last = members[start], members[np.append(start[1:], len(members)) - 1]
        edge = (own == 0) | (last == n - 1)
        ends = [_joined(rows.conv[members[a:a + e]]) if e else "" for a, e in zip(start.tolist(), found["n_ends"].tolist())]
        ends = [text if at_edge else hashlib.sha256(text.encode()).hexdigest() for text, at_edge in zip(ends, edge.tolist())]
        none = pa.nulls(len(start), pa.list_(pa.int64()))
        yield pa.record_batch([
            pa.array(np.full(len(start), number), pa.int32()), pa.array(np.full(len(start), depth), pa.int32()),
            pa.array(key[own].view(np.int64), mask=~edge), pa.array(above[own].view(np.int64), mask=~open_above[own]),
            pa.array(conv), pa.array(parent_conv[own], mask=open_above[own] | (depth == 0)),
            *[pa.array(found[k]) for k in _SUMS], pa.array(ends, pa.string()), none, none, none], schema=_SCHEMA)
        node = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(members))))
        above[members], parent_conv[members], open_above[members] = key[members], conv[node], edge[node]
    outermost = [rows.ids[2 * rows.first[i]:2 * (rows.first[i] + rows.length[i])] for i in (0, n - 1)]
    sizes = np.diff(rows.chars)[rows.first[0]:rows.first[0] + rows.length[0]]
    yield pa.RecordBatch.from_pylist([{"range": number, "first": outermost[0], "chars": sizes, "last": outermost[1]}],
                                     schema=_SCHEMA)


def _path_keys(ids: np.ndarray) -> np.ndarray:
    """Keys of all nodes on the way to a row's last turn, the root first."""
    keys, turns = np.zeros(len(ids) // 2 + 1, np.uint64), ids.reshape(-1, 2).view(np.uint64)
    added = mix(turns[:, 0] + mix(turns[:, 1]))
    for i in range(len(turns)):
        keys[i + 1] = mix(keys[i:i + 1] * np.uint64(31) + added[i:i + 1])[0]
    return keys


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What changes in the nodes of two neighbouring ranges, now that the rows that meet are known."""
    for batch in batches:
        for row in batch.to_pylist():
            last, first = (np.array(row[c], np.int64) for c in ("before", "first"))
            turns = min(len(last), len(first)) // 2
            same = (last[:2 * turns] == first[:2 * turns]).reshape(-1, 2).all(axis=1)
            shared = turns if same.all() else int(same.argmin())
            read = np.concatenate([[0], np.cumsum(row["chars"])]).astype(np.int64)
            depth = np.arange(shared + 1)
            # The first row opens no node that it shares, and the last one is no leaf if the first one goes on from it.
            continued = 2 * shared == len(last)
            yield pa.record_batch({
                "depth": pa.array(depth, pa.int32()), "key": pa.array(_path_keys(first)[:shared + 1].view(np.int64)),
                "n_children": pa.array(np.where(depth < shared, -1, 0)), "n_leaves": pa.array(np.full(shared + 1, -int(continued))),
                "shared_chars": pa.array(read[shared] - read[np.maximum(depth - 1, 0)])})


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that a node has in several ranges, read one range at a time."""
    node, digest = None, None
    done: list[tuple] = []
    for batch in batches:
        for depth, key, ends in zip(*(batch[c].to_pylist() for c in ("depth", "key", "ends"))):
            if node != (depth, key):
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (depth, key), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    done += [(*node, digest.hexdigest())] if node else []
    if done:
        yield pa.record_batch([pa.array([r[0] for r in done], pa.int32()), pa.array([r[1] for r in done], pa.int64()),
                               pa.array([r[2] for r in done])], names=["depth", "key", "ends"])


def prefix_trie(rows: DataFrame) -> DataFrame:
    """Nodes of the trie over :func:`conversation_rows`; no rows give no nodes.

    A node is a distinct sequence of the first ``depth`` turns; the root has none.
    Per node: ``conv_id``, the smallest id of its conversations; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_ends``, those that end here; ``n_children``;
    ``n_leaves`` below or at it; ``shared_chars``, the code points that its
    conversations need not repeat from its last turn on; and ``ends_sha256``,
    which names the set of conversations that end here (ids in order, comma-joined),
    however many they are.
    """
    ranges = (rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // _RANGE_TURNS + 1
    kept = staged(rows, "conversations")
    ranged = kept.repartitionByRange(ranges, "ids", "conv").withColumn("range", F.spark_partition_id())
    found = staged(ranged.mapInArrow(_range_nodes, _NODE), "nodes")
    parts = found.where("depth is not null")
    whole = parts.where("key is null").withColumnRenamed("ends", "ends_sha256")
    open_parts = parts.where("key is not null")
    borders = found.where("first is not null").select(
        "first", "chars", F.lag("last").over(Window.orderBy("range")).alias("before")).where("before is not null")
    changes = borders.mapInArrow(_meetings, "depth int, key long, n_children long, n_leaves long, shared_chars long")
    sums = open_parts.unionByName(changes, allowMissingColumns=True).groupBy("depth", "key").agg(
        F.min("conv").alias("conv"), F.max("parent").alias("parent"), F.max("parent_conv").alias("parent_conv"),
        *[F.sum(c).alias(c) for c in _SUMS])
    ends = (open_parts.where("n_ends > 0").select("depth", "key", "range", "ends").repartition("depth", "key")
            .sortWithinPartitions("depth", "key", "range").mapInArrow(_join_ends, "depth int, key long, ends string"))
    joined = staged(sums.join(ends.withColumnRenamed("ends", "ends_sha256"), ["depth", "key"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))), "joined-nodes")
    above = joined.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv").alias("above"))
    nodes = whole.unionByName(joined, allowMissingColumns=True).join(above, ["depth", "parent"], "left")
    return nodes.select(
        F.col("conv").alias("conv_id"), "depth", F.coalesce("above", "parent_conv").alias("parent_conv_id"), "n_convs", "n_ends",
        "n_children", "n_leaves", "shared_chars", "ends_sha256")
