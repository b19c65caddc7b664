"""The table behind the sales dashboard: every total that a viewer can drill into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered, month_start, row_revenue
from basketflow.schema import MONEY_SUM

DIMENSIONS = {"month": "all_months", "customer_state": "all_states", "product_category_name_english": "all_categories"}


def dashboard_cube(m: DataFrame, customers: DataFrame, cutoff: tuple[int, int] = (2018, 9)) -> DataFrame:
    """Orders, persons, revenue, mean review and delivery time for every mix of month, state and category.

    ``m`` has one row per order. Delivered orders count, without the incomplete months of
    the cutoff year from the cutoff month on. Where a dimension is totalled, its flag is true
    and its value NULL; a NULL with the flag false is a value that is missing. A person who buys
    in two months counts once in their total, so persons don't add up.
    """
    year, month = cutoff
    ts = F.col("order_purchase_timestamp")
    people = customers.select("customer_id", "customer_unique_id")
    orders = (m.where(is_delivered() & ((ts < month_start(year, month)) | (ts >= month_start(year + 1, 1))))
              .withColumn("month", F.to_date(F.trunc(ts, "MM"))).join(people, "customer_id", "left"))
    cube = orders.cube(*DIMENSIONS).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()],
        F.count("*").alias("orders"), F.count_distinct("customer_unique_id").alias("persons"),
        F.coalesce(F.sum(row_revenue()), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.avg("review_score").alias("avg_review"), F.avg("delivery_days").alias("avg_delivery_days"))
    return cube
