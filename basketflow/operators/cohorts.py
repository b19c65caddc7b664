"""Retention of buyers: cohorts by first purchase, and moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered, month_start, rounded_ratio, ts_literal
from basketflow.operators import rfm
from basketflow.schema import MONEY_SUM


def cohort_retention(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                     cutoff: tuple[int, int] = (2018, 9)) -> DataFrame:
    """How many persons of each first-purchase month order again, and what they spend.

    Delivered orders of known persons (customer_unique_id) count; months of the
    cutoff year from the cutoff month on are incomplete and left out before
    anything else. One row per cohort month and months since then with orders;
    revenue is price plus freight of the orders' items.

    Orders are added up per person and month first, so the windows see one row per
    month of a person and then one per month of a cohort, whatever a person orders.
    """
    year, month = cutoff
    ts = F.col("order_purchase_timestamp")
    kept = is_delivered() & ((ts < month_start(year, month)) | (ts >= month_start(year + 1, 1)))
    orders = shop_orders.where(kept).select("order_id", "customer_id", F.trunc(ts, "MM").alias("month"))
    spent = order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).alias("spent"))
    per_month = (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                 .join(spent, "order_id", "left")
                 .groupBy("customer_unique_id", "month").agg(F.count("*").alias("orders"), F.sum("spent").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (per_month.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.cast("int").alias("month_number"))
               .agg(F.count("*").alias("active_persons"), F.sum("orders").alias("total_orders"),
                    F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue")))
    # Everyone is active in the month of their first purchase.
    persons = F.max(F.when(F.col("month_number") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_persons", persons)
            .select("cohort_month", "month_number", "cohort_persons", "active_persons",
                    rounded_ratio(F.col("active_persons") * 100, "cohort_persons").alias("pct_active"),
                    "total_orders", "total_revenue")
            .orderBy("cohort_month", "month_number"))


def segment_migration(m: DataFrame, customers: DataFrame, date_before: dt.date = dt.date(2018, 2, 1),
                      date_after: dt.date = dt.date(2018, 8, 1)) -> DataFrame:
    """How many persons moved from each customer segment to each other one between two dates.

    At either date, persons are segmented by what they had purchased until then, with that
    date's own quartile edges; :class:`basketflow.operators.rfm.QuartileEdgeError` tells that two of
    these coincide. Persons who first bought between the dates come from the segment NULL.
    """
    def segments(date: dt.date, name: str) -> DataFrame:
        until = m.where(F.col("order_purchase_timestamp") < ts_literal(date.year, date.month, date.day))
        return rfm.rfm_segments_by_person(until, customers).select("customer_unique_id", F.col("customer_segment").alias(name))

    moved = (segments(date_after, "segment_after").join(segments(date_before, "segment_before"), "customer_unique_id", "left")
             .groupBy("segment_before", "segment_after").agg(F.count("*").alias("persons")))
    before = F.sum("persons").over(Window.partitionBy("segment_before"))
    return moved.select("segment_before", "segment_after", "persons",
                        rounded_ratio(F.col("persons") * 100, before).alias("pct_of_before"))
