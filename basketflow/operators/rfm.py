"""Customer segmentation by recency, frequency and monetary value (RFM).

Plan: one shuffle groups delivered fact rows by customer; every later step
reads that per-customer table. The snapshot time and the quartile edges are
a handful of scalars, computed by distributed aggregations and brought to the
driver as literals, so no customer row ever reaches the driver and no cross
join is needed to attach them. Scores and segments are then a projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import cents, is_delivered, rounded_ratio
from basketflow.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles

# Segment rules, first match wins: (segment, condition on r, f, m scores).
SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("Champions", "r_score = 4 AND f_score >= 2 AND m_score >= 3"),
    ("Loyal Customers", "r_score >= 3 AND f_score >= 2"),
    ("At Risk", "r_score <= 2 AND f_score >= 2"),
    ("Recent New Customers", "r_score >= 3 AND f_score = 1"),
)
FALLBACK_SEGMENT = "Lost/One-Time Low Spenders"
SEGMENTS: tuple[str, ...] = tuple(name for name, _ in SEGMENT_RULES) + (FALLBACK_SEGMENT,)


class QuartileEdgeError(ValueError):
    """Two quartile edges coincide, so the quarters are not well defined."""


def rfm_order_values(m: DataFrame) -> DataFrame:
    """Delivered fact rows with the fields scoring needs and each row's value."""
    return m.where(is_delivered()).select(
        "customer_id", "order_id", "order_purchase_timestamp", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_order_value"))


def rfm_snapshot(order_values: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row: the latest purchase plus ``offset_days`` days, time of day kept."""
    return order_values.agg(
        (F.max("order_purchase_timestamp") + F.make_interval(days=F.lit(offset_days)))
        .alias("snapshot_date"))


def keep_rows(df: DataFrame) -> DataFrame:
    """Cut lineage of a table read several times: a reliable checkpoint in the
    shared checkpoint folder when one is configured, else a persisted copy
    that Spark recomputes if an executor is lost."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def customer_totals(order_values: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: latest purchase, row count and summed value (exact decimal)."""
    return order_values.groupBy(key).agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_order_value").alias("monetary_exact"))


def rfm_values(order_values: DataFrame, key: str = "customer_id", offset_days: int = 1,
               keep: bool = False) -> DataFrame:
    """Recency (whole days to the snapshot), frequency (rows) and monetary (sum) per customer.

    The snapshot is the latest purchase of all customers plus ``offset_days``,
    taken from the per-customer maxima. ``keep`` checkpoints the per-customer
    table for callers that read it several times.
    """
    totals = customer_totals(order_values, key)
    if keep:
        totals = keep_rows(totals)
    latest = totals.agg(F.max("last_purchase")).first()[0]
    if latest is None:
        snapshot = F.lit(None).cast("timestamp_ntz")
    else:
        snapshot = _ts_literal(latest + dt.timedelta(days=offset_days))
    monetary = F.coalesce(F.col("monetary_exact"), F.lit(0).cast("decimal(10,2)"))
    return totals.select(
        key,
        F.timestamp_diff("DAY", F.col("last_purchase"), snapshot).cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        monetary.cast("double").alias("monetary"),
        (monetary * 100).cast("long").alias("monetary_cents"),
    )


def _edges(values: DataFrame, column: str, approximate: bool) -> list[tuple[float, float]]:
    if approximate:
        return approx_quantiles(values, column, QUARTILES)
    return exact_quantiles(values, column, QUARTILES)


def _check_distinct(measure: str, edges: list[tuple[float, float]]) -> None:
    points = [e for _, e in edges]
    if len(set(points)) < len(points):
        raise QuartileEdgeError(f"quartile edges of {measure} coincide: {points}")


def _bin(column: str, edges: list[tuple[float, float]]) -> Column:
    """1 plus the number of inner edges the value exceeds (bins close on the right)."""
    inner = [e for p, e in edges if 0.0 < p < 1.0]
    expr = F.lit(1)
    for e in inner:
        expr = expr + F.when(F.col(column) > F.lit(e), 1).otherwise(0)
    return expr


def quartile_edges(values: DataFrame, approximate: bool = False) -> dict[str, list[tuple[float, float]]]:
    """Edges of recency (days) and monetary (cents) over ``rfm_values`` rows."""
    return {"recency": _edges(values, "recency", approximate),
            "monetary": _edges(values, "monetary_cents", approximate)}


def rfm_quartile_edges(values: DataFrame) -> DataFrame:
    """The exact edges as rows: measure, p, edge (monetary in currency units)."""
    edges = quartile_edges(values)
    rows = [("recency", p, e) for p, e in edges["recency"]]
    rows += [("monetary", p, e / 100.0) for p, e in edges["monetary"]]
    spark = values.sparkSession
    return spark.createDataFrame(rows, "measure string, p double, edge double")


def recency_score(column: str, edges: list[tuple[float, float]]) -> Column:
    """4 for the most recent quarter, 1 for the least recent."""
    return (F.lit(5) - _bin(column, edges)).cast("int")


def monetary_score(column: str, edges: list[tuple[float, float]]) -> Column:
    """1 for the lowest-spending quarter, 4 for the highest."""
    return _bin(column, edges).cast("int")


def frequency_score(column: str = "frequency") -> Column:
    """1, 2 or 3 as counted; anything else (0 too) scores 4."""
    f = F.col(column)
    return F.when(f.isin(1, 2, 3), f).otherwise(4).cast("int")


def segment_expr() -> Column:
    """Segment name from the three scores, first matching rule wins."""
    expr = None
    for name, condition in SEGMENT_RULES:
        cond = F.expr(condition)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def _scored(values: DataFrame, key: str, approximate: bool, check_edges: bool) -> DataFrame:
    edges = quartile_edges(values, approximate)
    if check_edges:
        for measure, e in edges.items():
            _check_distinct(measure, e)
    if not edges["recency"]:
        return values.select(key, "recency", "frequency", "monetary",
                             F.lit(None).cast("int").alias("r_score"),
                             F.lit(None).cast("int").alias("m_score"),
                             F.lit(None).cast("int").alias("f_score")).limit(0)
    return values.select(
        key, "recency", "frequency", "monetary",
        recency_score("recency", edges["recency"]).alias("r_score"),
        monetary_score("monetary_cents", edges["monetary"]).alias("m_score"),
        frequency_score().alias("f_score"))


def rfm_recency_score(values: DataFrame, key: str = "customer_id") -> DataFrame:
    edges = exact_quantiles(values, "recency", QUARTILES)
    _check_distinct("recency", edges)
    if not edges:
        return values.select(key, "recency", F.lit(None).cast("int").alias("r_score")).limit(0)
    return values.select(key, "recency", recency_score("recency", edges).alias("r_score"))


def rfm_monetary_score(values: DataFrame, key: str = "customer_id") -> DataFrame:
    edges = exact_quantiles(values, "monetary_cents", QUARTILES)
    _check_distinct("monetary", edges)
    if not edges:
        return values.select(key, "monetary", F.lit(None).cast("int").alias("m_score")).limit(0)
    return values.select(key, "monetary", monetary_score("monetary_cents", edges).alias("m_score"))


def rfm_frequency_score(values: DataFrame, key: str = "customer_id") -> DataFrame:
    """``values`` may also come from :func:`customer_totals`, which starts no job."""
    return values.select(key, "frequency", frequency_score().alias("f_score"))


def rfm_segments_from_values(values: DataFrame, key: str = "customer_id", approximate: bool = False,
                             check_edges: bool = True) -> DataFrame:
    scored = _scored(values, key, approximate, check_edges)
    return scored.select(key, "recency", "frequency", "monetary", "r_score", "m_score", "f_score",
                         segment_expr().alias("customer_segment"))


def rfm_segments(m: DataFrame, key: str = "customer_id", approximate: bool = False) -> DataFrame:
    """Scores and segment per customer record from the fact table.

    Exact edges fail with :class:`QuartileEdgeError` when two coincide;
    ``approximate`` uses sketch edges and accepts coinciding ones.
    """
    values = rfm_values(rfm_order_values(m), key, keep=True)
    return rfm_segments_from_values(values, key, approximate, check_edges=not approximate)


def person_order_values(m: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered fact rows keyed by the person (customer_unique_id)."""
    people = customers.select("customer_id", "customer_unique_id")
    return rfm_order_values(m).join(people, "customer_id", "inner")


def rfm_segments_by_person(m: DataFrame, customers: DataFrame) -> DataFrame:
    """As :func:`rfm_segments`, keyed by person, so repeat buyers count as such."""
    values = rfm_values(person_order_values(m, customers), "customer_unique_id", keep=True)
    return rfm_segments_from_values(values, "customer_unique_id")


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first; empty segments have no row."""
    return (segments.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "customer_segment"))


def rfm_segment_profile(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment."""
    g = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency").alias("r_n"), F.count("recency").alias("r_d"),
        F.sum("frequency").alias("f_n"), F.count("frequency").alias("f_d"),
        F.sum(cents(F.col("monetary").cast("decimal(20,2)"))).alias("m_n"),
        F.count("monetary").alias("m_d"))
    return (g.select("customer_segment", "customers",
                     rounded_ratio("r_n", "r_d").alias("avg_recency"),
                     rounded_ratio("f_n", "f_d").alias("avg_frequency"),
                     rounded_ratio("m_n", F.col("m_d") * 100).alias("avg_monetary"))
            .orderBy(F.desc("customers"), "customer_segment"))


def rfm_score_grid(segments: DataFrame) -> DataFrame:
    """Customers per (r, f, m) score combination, with the segment they share."""
    return (segments.groupBy("r_score", "f_score", "m_score")
            .agg(F.max("customer_segment").alias("customer_segment"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy("r_score", "f_score", "m_score"))


def state_segment_mix(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Segment mix per customer state; customers without a state row form the NULL state."""
    states = customers.select("customer_id", "customer_state")
    g = (segments.select("customer_id", "customer_segment")
         .join(states, "customer_id", "left")
         .groupBy("customer_state", "customer_segment")
         .agg(F.count(F.lit(1)).alias("customers")))
    g = g.withColumn("__total", F.sum("customers").over(Window.partitionBy("customer_state")))
    return (g.select("customer_state", "customer_segment", "customers",
                     rounded_ratio(F.col("customers") * 100, "__total").alias("pct_of_state"))
            .orderBy(F.asc_nulls_first("customer_state"), F.desc("customers"), "customer_segment"))

