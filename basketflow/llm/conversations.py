"""Chat formatting of logged conversations, without those that others continue.

Chat logs often hold a conversation again after every turn. Each turn gets a
rolling hash of the conversation up to it. A conversation whose whole hash is
the hash of another one's beginning is a snapshot of that and goes; of equal
ones the smallest id stays. What is left is rendered with role marks.

Turns are ordered in ranges of the whole table and hashes are combined by
exclusive or, so neither a very long conversation nor a very common beginning
is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

# Turns that one rendered row holds at most.
ROW_TURNS = 1000

_PREFIX = ["position", "a", "b"]


def _carried(turns: DataFrame, **values: Column) -> DataFrame:
    """What the ranges before have of the conversation that reaches into a range.

    Ranges are ordered, so this is one row per range at most and can be sent to every task.
    """
    before = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("range", "conv").agg(*[v.alias(k) for k, v in values.items()])
    names = {k: (F.sum(k) if k == "position" else F.bit_xor(k)).over(before) for k in values}
    found = parts.select("range", "conv", *[v.alias(f"before_{k}") for k, v in names.items()])
    return F.broadcast(found.where(F.col(f"before_{next(iter(values))}").isNotNull()))


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Turns with their ``position`` (from 1) and the hashes ``a`` and ``b`` up to them.

    Turns with equal numbers are ordered by content, those without a number come
    first, and rows that repeat another one entirely count once. A null role is ``user``, a null text is empty. Turns without a
    conversation id belong to none and are left out.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.xxhash64("role", "text"))
    ranged = staged(rows.repartitionByRange("conv", "turn", "content").withColumn("range", F.spark_partition_id()), "turns")
    within = Window.partitionBy("range", "conv").orderBy("turn", "content", "role", "text")
    turn = F.struct("turn", "role", "text")
    ranged = ranged.withColumn("last", F.lag(turn).over(within)).where(~turn.eqNullSafe(F.col("last"))).drop("last")
    placed = (ranged.withColumn("position", F.row_number().over(within).cast("long"))
              .join(_carried(ranged, position=F.count("*")), ["range", "conv"], "left")
              .withColumn("position", F.col("position") + F.coalesce("before_position", F.lit(0)))
              .withColumn("own_a", F.xxhash64("position", "role", "text"))
              .withColumn("own_b", F.xxhash64("text", "role", "position")).drop("before_position", "content", "turn"))
    placed = staged(placed, "positions")
    upto = Window.partitionBy("range", "conv").orderBy("position")
    carried = _carried(placed, a=F.bit_xor("own_a"), b=F.bit_xor("own_b"))
    rolled = placed.select("*", *[F.bit_xor(f"own_{x}").over(upto).alias(x) for x in "ab"]).join(
        carried, ["range", "conv"], "left")
    return rolled.select("conv", "role", "text", "position", "own_a", "own_b", *[
        F.col(x).bitwiseXOR(F.coalesce(f"before_{x}", F.lit(0))).alias(x) for x in "ab"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv`` of the conversations, from :func:`ordered_turns`, that no other one continues or equals."""
    keys = turns.select("conv", *_PREFIX, "own_a", "own_b")
    whole = keys.groupBy("conv").agg(F.max(F.struct(*_PREFIX)).alias("end")).select("conv", "end.*")
    continued = keys.where("position > 1").select(
        (F.col("position") - 1).alias("position"),
        *[F.col(x).bitwiseXOR(F.col(f"own_{x}")).alias(x) for x in "ab"]).distinct()
    return whole.groupBy(*_PREFIX).agg(F.min("conv").alias("conv")).join(continued, _PREFIX, "left_anti").select("conv")


def chat_turn(role: Column, text: Column) -> Column:
    """One turn between role marks; marks inside the text are broken up."""
    plain = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def chat_texts(turns: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """Rendered conversations: the id, ``part``, ``n_turns`` and ``text``.

    A conversation is one row (``part`` 0); one of over ``ROW_TURNS`` turns goes
    on in further parts.
    """
    ordered = staged(ordered_turns(turns, id_col, **columns), "rolled")
    kept = ordered.join(maximal_conversations(ordered), "conv", "left_semi")
    part = F.floor((F.col("position") - 1) / ROW_TURNS).cast("int")
    pieces = F.array_sort(F.collect_list(F.struct("position", chat_turn(F.col("role"), F.col("text")).alias("text"))))
    return kept.groupBy("conv", part.alias("part")).agg(F.count("*").alias("n_turns"), pieces.alias("pieces")).select(
        F.col("conv").alias(id_col), "part", "n_turns", F.array_join("pieces.text", "").alias("text"))
