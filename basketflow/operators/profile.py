"""Profiling of the raw orders table before the fact build."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import rounded_ratio


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table, unchanged, for a visual check."""
    return df.limit(n)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per raw status (exact text, NULL a group) and their share of all orders."""
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    g = g.withColumn("__total", F.sum("total_orders").over(Window.partitionBy()))
    return (g.select("order_status", "total_orders",
                     rounded_ratio(F.col("total_orders") * 100, "__total").alias("pct_of_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("order_status")))


def purchase_date_range(orders: DataFrame) -> DataFrame:
    """Latest and earliest purchase time over all orders."""
    ts = F.col("order_purchase_timestamp")
    return orders.agg(F.max(ts).alias("last_order"), F.min(ts).alias("first_order"))


def missing_delivery_count(orders: DataFrame) -> DataFrame:
    """Orders in all, and orders with no customer delivery date."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_order"),
        F.count(F.when(F.col("order_delivered_customer_date").isNull(), 1)).alias("missing_orders"))


def distinct_statuses(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct statuses, NULL first, then by code point."""
    return (orders.select("order_status").distinct()
            .orderBy(F.asc_nulls_first("order_status")).limit(n))
