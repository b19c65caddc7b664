"""Running monthly order count and item revenue of delivered orders, from
order and item streams where items may arrive before or long after their order.

Both streams are unioned and aggregated per order. Spark keeps one state row for each order:
since when it counts, its month, and its items with the time of the micro-batch that brought
them. There is no watermark, so no row is ever dropped for lateness. Each micro-batch adds
only what is new to the month totals: orders that count for the first time with all their items,
and new items of earlier ones. The totals are a table with one row per month, which is written as a
new version under the batch id; replaying a batch after a restart gives the same totals.

An order counts once, from the first row that says it is delivered.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.measures import is_delivered

REVENUE = "decimal(22,2)"


def month_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """What the new delivered orders and new items of a batch add to the months, one row per order."""
    purchase, now = F.col("order_purchase_timestamp"), F.current_timestamp()
    delivered = orders.where(is_delivered()).select("order_id", F.struct(
        now.alias("since"), F.year(purchase).alias("year"), F.month(purchase).alias("month")).alias("counted"))
    value = F.coalesce(F.col("price") + F.coalesce("freight_value", F.lit(0)), F.lit(0)).cast(REVENUE)
    sold = items.where(F.col("order_id").isNotNull()).select(
        "order_id", F.struct(now.alias("since"), value.alias("value")).alias("item"))
    known = delivered.unionByName(sold, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("counted").alias("counted"), F.collect_list("item").alias("items"))
    # An order that counts from now on brings all its items, an earlier one those that are new.
    first = F.col("counted.since") == now
    fresh = F.filter("items", lambda item: first | (item["since"] == now))
    revenue = F.aggregate(fresh, F.lit(0).cast(REVENUE), lambda total, item: (total + item["value"]).cast(REVENUE))
    return known.where(F.col("counted").isNotNull()).select(
        "counted.year", "counted.month", first.cast("long").alias("total_orders"), revenue.alias("total_revenue"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("year", "month").agg(
        F.sum("total_orders").alias("total_orders"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"))


def latest_totals(spark: SparkSession, totals_path: str, before: int | None = None) -> DataFrame | None:
    """The month totals of the latest batch (before ``before``), or None."""
    try:
        versions = spark.read.parquet(totals_path)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    latest = versions.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def _apply_batch(totals_path: str):
    def apply(changes: DataFrame, batch_id: int) -> None:
        totals = _summed(changes)
        previous = latest_totals(changes.sparkSession, totals_path, before=batch_id)
        if previous is not None:
            totals = _summed(totals.unionByName(previous))
        totals.coalesce(1).write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")
    return apply


def start_monthly_revenue_stream(orders: DataFrame, items: DataFrame, totals_path: str,
                                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; month totals versions go to ``totals_path``."""
    writer = (month_changes(orders, items).writeStream
              .foreachBatch(_apply_batch(totals_path))
              .option("checkpointLocation", checkpoint)
              .outputMode("update"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current month totals: year, month, delivered orders and their item revenue."""
    latest = latest_totals(spark, totals_path)
    if latest is None:
        return spark.createDataFrame([], f"year int, month int, total_orders bigint, total_revenue {REVENUE}")
    return latest.select("year", "month", "total_orders", "total_revenue").orderBy("year", "month")
