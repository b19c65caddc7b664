"""Mixing sources to target weights by repeating documents.

Words are counted per source, targets follow from the weights, and the rate of
a source is its target over its words. Every document appears floor(rate)
times, and once more with the probability of the remaining fraction, drawn from
a hash of its id: a rerun makes the same choice. A few long documents could take a
source far off its target, so the bound below which draws count is moved from the
fraction to where the words of the documents below it come nearest to what is missing.

All of it is DataFrame expressions; the plan per source is a small table, so that
documents are joined to it without being moved where Spark finds it small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged, unused_name

# Most copies of a source's words that a mix may hold.
MOST_REPEATS = 2.0
# Different draws, as a power of two.
_DRAW_BITS = 16


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: Column, seed: int) -> Column:
    """A whole number below 2 ** _DRAW_BITS that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _DRAW_BITS).cast("int")


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn.

    The order is taken over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(options, F.pmod(turn, F.lit(len(weights)))))


def mix_targets(weighted: DataFrame, total_share: float = 1.5, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Split ``total_share`` times all words over the sources by ``weight``.

    No target exceeds ``most_repeats`` times its source's size: the excess goes
    to the other sources by weight until none is above. Takes and keeps the
    columns ``source``, ``source_size`` and ``weight``; adds ``target``.
    """
    sources = staged(weighted, "sources")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        # A source is full when its share at the present level reaches its limit.
        capped = (limit <= F.col("weight") * F.lit(level)) | (F.col("weight") <= 0)
        room = F.when(F.col("weight") > 0, limit).otherwise(F.lit(0.0))
        count, taken, weight = sources.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, room)), F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not weight:
            break
        full, level = count, max(level, (total - (taken or 0.0)) / weight)
    share = F.when(F.col("weight") > 0, F.least(limit, F.col("weight") * F.lit(level))).otherwise(F.lit(0.0))
    return sources.withColumn("target", share)


def _extra_copies(targets: DataFrame, drawn: DataFrame) -> DataFrame:
    """Adds ``draws_below``: documents with a smaller draw appear once more than floor(rate) times.

    ``drawn`` has the words per source and draw; windows see one row for each of these.
    """
    words = F.sum("size").over(Window.partitionBy("drawn_source").orderBy("draw"))
    upto = drawn.select(F.col("source").alias("drawn_source"), "draw", "size").withColumn("words", words)
    missing = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    plan = targets.select("*", missing.alias("missing")).where("source_size > 0")
    off = F.abs(F.col("words") - F.col("missing"))
    nearest = (plan.join(upto, F.col("source").eqNullSafe(F.col("drawn_source"))).groupBy("drawn_source")
               .agg(F.min(F.struct(off.alias("off"), (F.col("draw") + 1).alias("below"))).alias("best"), F.max("missing").alias("none")))
    below = nearest.select("drawn_source", F.when(F.col("none") > F.col("best.off"), F.col("best.below")).otherwise(0).alias("below"))
    return targets.join(below, F.col("source").eqNullSafe(F.col("drawn_source")), "left").select(
        *targets.columns, F.coalesce("below", F.lit(0)).alias("draws_below"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
             most_repeats: float = MOST_REPEATS, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text") -> DataFrame:
    """The small table that a mix follows: ``source`` (null is one too), ``source_size`` in
    words, ``weight``, ``target`` and ``draws_below``. Texts are read once for it."""
    drawn = staged(docs.select(F.col(source_col).cast("string").alias("source"), _draw(F.col(id_col), seed).alias("draw"),
                               word_count(text_col).alias("size"))
                   .groupBy("source", "draw").agg(F.sum("size").alias("size")), "draws")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    return staged(_extra_copies(mix_targets(repeating_weights(sizes, weights), total_share, most_repeats), drawn), "mix-plan")


def _copies(plan: str, key: Column, seed: int) -> Column:
    """floor(rate) copies, and one more if the key's draw is low enough.

    A source without words has no rate; its documents appear once.
    """
    size, target, below = (F.col(f"{plan}.{c}") for c in ("source_size", "target", "draws_below"))
    rate = F.when(size > 0, target / size).otherwise(F.lit(1.0))
    return (F.floor(rate) + F.when(_draw(key, seed) < below, 1).otherwise(0)).cast("int")


def _with_plan(docs: DataFrame, targets: DataFrame, source_col: str, name: str) -> DataFrame:
    plan = targets.select(F.struct("source", "source_size", "target", "draws_below").alias(name))
    return docs.join(plan, docs[source_col].cast("string").eqNullSafe(F.col(f"{name}.source")))


def copies_per_document(docs: DataFrame, targets: DataFrame, seed: int = 17, id_col: str = "doc_id",
                        source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per document: id, ``size``, ``source_size``, ``target`` and ``copies``.

    ``targets`` comes from :func:`plan_mix` with the same seed. Rows with equal ids
    (null ones too) get equal draws.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    return _with_plan(sized, targets, "source", "plan").select(
        F.col("id").alias(id_col), "size", "plan.source_size", "plan.target", _copies("plan", F.col("id"), seed).alias("copies"))


def mix_documents(docs: DataFrame, targets: DataFrame, seed: int = 17, id_col: str = "doc_id",
                  source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as its copies say, with all its columns."""
    plan, copy = (unused_name(docs, name) for name in ("plan", "copy"))
    return (_with_plan(docs, targets, source_col, plan)
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), _copies(plan, docs[id_col], seed)))).select(*docs.columns))
