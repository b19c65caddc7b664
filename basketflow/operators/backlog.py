"""The order backlog day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("open_orders", "in_transit", "long_transit", "overdue")


def _spells(long_days: int) -> dict[str, Column]:
    """Per count, the first day at whose end an order that is still open falls under it."""
    bought = F.to_date("order_purchase_timestamp")
    carried = F.col("order_delivered_carrier_date")
    # A parcel that is long under way at midnight sharp counts for the day that ends then.
    long_since = F.to_date(carried + F.make_interval(days=F.lit(long_days)) - F.expr("INTERVAL 1 MICROSECOND"))
    starts = {"open_orders": bought, "in_transit": F.to_date(carried), "long_transit": long_since,
              "overdue": F.date_add(F.to_date("order_estimated_delivery_date"), 1)}
    return {name: F.when(start.isNotNull(), F.greatest(bought, start)) for name, start in starts.items()}


def order_backlog_by_day(shop_orders: DataFrame, customers: DataFrame, long_days: int = 20) -> DataFrame:
    """Orders that are open at the end of each day, per customer state, and how many of them are
    in transit, in transit for ``long_days`` x 24 hours, and past their promised day.

    Canceled and unavailable orders are left out, and delivered ones without a delivery
    date, since nobody knows when they ended. Every state has a row for every day from the first
    purchase to the last event of all; buyers without a record are the state NULL.

    An order adds one where it starts to count and takes it away where it ends, whatever time lies
    between. These changes are summed per state and day, and the running sums see one row per day.
    """
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    ended = F.col("order_delivered_customer_date")
    orders = (shop_orders.where(~status.isin("canceled", "unavailable") & ~((status == "delivered") & ended.isNull()))
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    first, last = orders.agg(F.to_date(F.min("order_purchase_timestamp")), F.to_date(F.greatest(
        *[F.max(c) for c in ("order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date")]))).first()
    one = lambda day, name, n: F.struct(day.alias("day"), *[F.lit(n if c == name else 0).alias(c) for c in COUNTS])
    changes = []
    for name, start in _spells(long_days).items():
        counts = start.isNotNull() & (ended.isNull() | (start < F.to_date(ended)))
        changes += [F.when(counts, one(start, name, 1)), F.when(counts & ended.isNotNull(), one(F.to_date(ended), name, -1))]
    changed = orders.select("customer_state", F.explode(F.array_compact(F.array(*changes))).alias("c")).select("customer_state", "c.*")
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every_day = orders.select("customer_state").distinct().select("customer_state", days.alias("day"), *[F.lit(0).alias(c) for c in COUNTS])
    per_day = (changed.where(F.col("day") <= F.lit(last).cast("date")).unionByName(every_day)
               .groupBy("customer_state", "day").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    so_far = Window.partitionBy("customer_state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("customer_state", "day", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
