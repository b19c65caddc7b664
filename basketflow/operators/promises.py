"""Delivery dates that shops can keep, learnt from how long earlier parcels took."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered, ts_literal
from basketflow.operators.fact import delivery_days_expr

# So many orders of the whole shop are mixed into each state's own, which steadies small states.
PRIOR_ORDERS = 20


def delivery_promise(shop_orders: DataFrame, customers: DataFrame, promise_from: dt.date = dt.date(2018, 6, 1),
                     kept: float = 0.9, settled_days: int = 45) -> DataFrame:
    """For orders purchased from ``promise_from`` on, the days in which a share ``kept`` of such parcels arrives.

    Where the buyer lives decides most of it: the promise is that share's quantile over
    the state's earlier deliveries, drawn towards the quantile of all where the state has few. Only
    deliveries before ``promise_from`` are known by then, so orders of the last ``settled_days``
    before it would show their fast parcels alone; they are left out unless there are no others. Without any
    history, the date that the order was given counts.

    Quantiles are taken over counts per number of days, and every task gets the promises of all
    states (two-letter codes, so a few hundred at most): a state with most orders costs no more than others.
    """
    start = ts_literal(promise_from.year, promise_from.month, promise_from.day)
    bought = F.col("order_purchase_timestamp")
    orders = (shop_orders.where(is_delivered()).withColumn("delivery_days", delivery_days_expr()).where("delivery_days is not null")
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    past = orders.where((bought < start) & (F.col("order_delivered_customer_date") < start))
    settled = bought < start - F.make_interval(days=F.lit(settled_days))
    days = lambda rows: F.percentile(F.when(rows, F.col("delivery_days")), F.lit(kept))
    overall, every = past.agg(days(settled), days(F.lit(True))).first()
    overall = F.lit(every if overall is None else overall).cast("double")
    own = past.groupBy("customer_state").agg(days(settled).alias("own"), F.count_if(settled).alias("n"))
    own = shop_orders.sparkSession.createDataFrame(own.collect(), own.schema)
    drawn = (F.col("own") * F.col("n") + overall * PRIOR_ORDERS) / (F.col("n") + PRIOR_ORDERS)
    given = F.datediff("order_estimated_delivery_date", bought)
    promised = F.greatest(F.ceil(F.coalesce(drawn, overall, given.cast("double"), F.lit(0.0))).cast("int"), F.lit(0))
    return (orders.where(bought >= start).join(own, "customer_state", "left")
            .select("order_id", promised.alias("promised_days"), F.date_add(F.to_date(bought), promised).alias("promised_date"), "delivery_days"))
