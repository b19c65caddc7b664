"""Shared measures and exact rounding.

Means and percentages are computed as ratios of exact integers and rounded
half away from zero, so results do not depend on the order in which floating
point partial sums are merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"

# Delivery-time buckets: inclusive upper bound in days and label (the dashes
# are U+2014 em dashes). Days above the last bound, or unknown, go to the
# fallback label.
DELIVERY_BUCKETS: tuple[tuple[int, str], ...] = (
    (7, "01 — 1 to 7 days"),
    (14, "02 — 8 to 14 days"),
    (21, "03 — 15 to 21 days"),
    (28, "04 — 22 to 28 days"),
)
LAST_BUCKET = "05 — 29+ days"

# Buckets of whole days between a person's consecutive delivered orders:
# inclusive upper bound in days and label. Longer gaps get the fallback label.
GAP_BUCKETS: tuple[tuple[int, str], ...] = (
    (0, "0 days"),
    (7, "1-7 days"),
    (30, "8-30 days"),
    (90, "31-90 days"),
    (180, "91-180 days"),
    (365, "181-365 days"),
)
LAST_GAP_BUCKET = "366+ days"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for whole numbers a and b > 0."""
    a, b = a.cast(WHOLE), b.cast(WHOLE)
    rem = a % b
    truncated = ((a - rem) / b).cast(WHOLE)
    return F.when(rem < 0, truncated - 1).otherwise(truncated)


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, as a double.

    Both inputs must be whole numbers (counts, sums of whole numbers, or money
    scaled to cents). NULL when either is NULL or the denominator is 0.
    """
    n = col(numerator).cast(WHOLE)
    d = col(denominator).cast(WHOLE)
    n = F.when(d < 0, -n).otherwise(n)
    d = F.abs(d)
    unit = 10 ** places
    magnitude = floor_div(F.abs(n) * F.lit(2 * unit).cast(WHOLE) + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    scaled = signed / F.lit(unit).cast("decimal(10,0)")
    return F.when(d > 0, scaled.cast("double"))


def cents(money: Column | str) -> Column:
    """A two-decimal money value as whole cents."""
    return (col(money) * 100).cast(WHOLE)


def money_double(money: Column | str, places: int = 2) -> Column:
    """Exact decimal rounded half away from zero, reported as a double."""
    return F.round(col(money), places).cast("double")


def row_revenue() -> Column:
    """Revenue of one fact row: item price plus freight (NULL without items)."""
    return F.col("price") + F.col("freight_value")


def revenue_sum() -> Column:
    """Sum of row revenue; rows without a price add nothing, NULL if none has one."""
    return F.sum(row_revenue())


def distinct_orders() -> Column:
    return F.count_distinct("order_id")


def mean_parts(name: str, c: Column | str) -> list[Column]:
    """Aggregates for an exact mean of a whole-number column: sum and count."""
    return [F.sum(col(c)).alias(f"{name}__n"), F.count(col(c)).alias(f"{name}__d")]


def mean_of(name: str, places: int = 2) -> Column:
    """Rounded mean from the parts produced by :func:`mean_parts`."""
    return rounded_ratio(F.col(f"{name}__n"), F.col(f"{name}__d"), places)


def delivery_bucket(days: Column | str = "delivery_days") -> Column:
    """Bucket label of a delivery time; NULL days fall in the last bucket."""
    d = col(days)
    expr = None
    for bound, label in DELIVERY_BUCKETS:
        expr = F.when(d <= bound, F.lit(label)) if expr is None else expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit(LAST_BUCKET))


def gap_bucket(days: Column | str) -> tuple[Column, Column]:
    """Position (1-based) and label of a gap in whole days."""
    d = col(days)
    rank, label = None, None
    for i, (bound, text) in enumerate(GAP_BUCKETS, start=1):
        rank = F.when(d <= bound, F.lit(i)) if rank is None else rank.when(d <= bound, F.lit(i))
        label = F.when(d <= bound, F.lit(text)) if label is None else label.when(d <= bound, F.lit(text))
    return rank.otherwise(F.lit(len(GAP_BUCKETS) + 1)), label.otherwise(F.lit(LAST_GAP_BUCKET))


def is_delivered() -> Column:
    """Exact status match: case and white space matter."""
    return F.col("order_status") == F.lit("delivered")


def ts_literal(year: int, month: int, day: int = 1) -> Column:
    """A timestamp_ntz literal at midnight, usable in filters pushed to scans."""
    return F.lit(f"{int(year):04d}-{int(month):02d}-{int(day):02d} 00:00:00").cast("timestamp_ntz")


def month_start(year: int, month: int) -> Column:
    return ts_literal(year, month)


def next_month_start(year: int, month: int) -> Column:
    return ts_literal(year + month // 12, month % 12 + 1)


def city_spelling(city: Column | str) -> Column:
    """A city name in lower case, with white space tidied (no-break spaces too)."""
    return F.trim(F.regexp_replace(F.lower(col(city)), "[ \u00a0]+", " "))


def any_accents(text: Column | str) -> Column:
    """``text`` such that it equals, and groups with, its spellings in other accents or case."""
    return F.collate(col(text), "UNICODE_CI_AI")
