"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the sorted array of the ``k`` smallest distinct 64-bit hashes
of a text's shingles. It estimates how alike two texts are, how much of one is
in the other and how many distinct shingles there are, and fingerprints of
parts merge into the one of the whole. Everything here is built from DataFrame
functions, evaluated inside each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """The text's bottom-k sketch, an ascending array of longs.

    Words are what stands between ASCII white space. A text of fewer than
    ``words`` words is one shingle; one without words, or null, has an empty
    fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(split, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1)))
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, words))))

    return F.slice(F.sort_array(F.array_distinct(_once(hashes, shingles))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1.

    Two empty fingerprints are alike (1).
    """
    return _once(merged(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(float(k - 1)) / span)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    both = distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merge_fingerprints(df: DataFrame, keys: list[str], column: str = "fingerprint",
                       k: int = SKETCH_SIZE, spread: int = 64) -> DataFrame:
    """One fingerprint per key over any number of rows.

    Rows of a key are merged in ``spread`` portions first, each of which passes
    on ``k`` hashes only, so a key with very many rows is no burden.
    """
    hashes = df.select(*keys, F.explode(column).alias("_hash")).distinct()
    hashes = hashes.withColumn("_portion", F.pmod(F.xxhash64("_hash"), F.lit(spread)))
    for group in ([*keys, "_portion"], keys):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("_hash"))
        hashes = hashes.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return hashes.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
