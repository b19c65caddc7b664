"""A bit table of fixed size that tells which hashes can be in a set.

It takes 8 MB however many hashes it covers, so it may be sent to every task.
It never denies a hash that is in the set; the fuller it gets, the more others
it lets through, so an exact join has to follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 20


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits of the 64-bit hashes in ``column``, at most ``_SLOTS`` words of 64."""
    h = F.col(column)
    slots = (hashes.where(h.isNotNull())
             .groupBy(F.shiftrightunsigned(h, 44).cast("int").alias("slot"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(_SLOTS, dtype=np.uint64)
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (table[(hashes >> np.uint64(44)).astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def among(key: Column, found: DataFrame) -> Column:
    """Whether rows with this ``key`` can be among ``found``; surely not where false.

    Both sides name the key alike. Only rows for which this is true have to be
    moved to join ``found``.
    """
    keys = found.select(F.xxhash64(key).alias("key"))
    table = found.sparkSession.sparkContext.broadcast(bit_table(keys, "key"))

    @F.arrow_udf("boolean")
    def in_table(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(table.value, hashes.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    return in_table(F.xxhash64(key))
