"""The risk that a delivered order gets a bad review, learnt from earlier orders.

A logistic regression over what is known when the parcel arrives: how long it
took, how late it was, and what the order held and cost. It is fitted by Spark ML
on orders purchased before a date; newer ones are scored by a plain expression of
its coefficients. Reviews are used for the earlier orders alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered, ts_literal
from basketflow.operators.fact import delivery_days_expr

# The highest score of a bad review, and the score that a missing review stands for.
LOW_SCORE, NO_REVIEW = 2, 3
# Strength of the penalty on coefficients, which keeps rare traits from misleading small shops.
PENALTY = 0.01


def _known(value: Column, most: float) -> Column:
    """A number from 0 to 1, in proportion up to ``most``."""
    return F.greatest(F.least(value.cast("double"), F.lit(most)), F.lit(0.0)) / most


def delivery_traits(orders: DataFrame, order_items: DataFrame, order_payments: DataFrame, customers: DataFrame,
                    sellers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Delivered orders with a delivery date, with one number from 0 to 1 per trait, never NULL.

    A value that is missing counts as 0 and sets a trait of its own. Returns the names of the traits too.
    """
    items = order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.max("seller_id").alias("seller_id"))
    payments = order_payments.groupBy("order_id").agg(F.max("payment_installments").alias("installments"))
    joined = (orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull())
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .join(items, "order_id", "left").join(payments, "order_id", "left")
              .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    arrived, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    late = F.datediff(arrived, promised)
    handed_over = F.datediff(F.to_date("order_delivered_carrier_date"), F.to_date("order_purchase_timestamp"))
    values: Mapping[str, Column] = {
        "late": (late > 0).cast("double"), "days_late": _known(late, 14), "weeks_late": _known(late, 60),
        "days_early": _known(-late, 30), "days": _known(delivery_days_expr(), 30), "long_days": _known(delivery_days_expr() - 30, 30),
        "handling": _known(handed_over, 14), "lines": _known(F.col("lines") - 1, 5), "price": _known(F.log1p("price"), 8),
        "freight": _known(F.log1p("freight"), 6), "installments": _known(F.col("installments"), 12),
        "other_state": (F.col("customer_state") != F.col("seller_state")).cast("double")}
    traits = {name: F.coalesce(v, F.lit(0.0)) for name, v in values.items()}
    traits |= {f"no_{name}": values[name].isNull().cast("double") for name in ("late", "days", "handling", "price", "other_state")}
    return joined.select("order_id", "order_purchase_timestamp", *[v.alias(k) for k, v in traits.items()]), list(traits)


def low_reviews(order_reviews: DataFrame) -> DataFrame:
    """Per reviewed order, whether its lowest score is a bad one."""
    lowest = F.coalesce(F.min("review_score"), F.lit(NO_REVIEW))
    return order_reviews.groupBy("order_id").agg((lowest <= LOW_SCORE).cast("int").alias("low_review"))


def _risk(past: DataFrame, traits: list[str]) -> Column:
    """The fitted probability as an expression of the traits; one half if there is nothing to learn from."""
    kinds = {r["low_review"]: r["count"] for r in past.groupBy("low_review").count().collect()}
    if len(kinds) < 2:
        return F.lit(float(next(iter(kinds), 0.5)))
    model = LogisticRegression(labelCol="low_review", regParam=PENALTY).fit(
        VectorAssembler(inputCols=traits, outputCol="features").transform(past))
    total = F.lit(float(model.intercept))
    for name, weight in zip(traits, model.coefficients.toArray().tolist()):
        total = total + F.col(name) * weight
    return 1 / (1 + F.exp(-total))


def low_review_risk(shop_orders: DataFrame, order_items: DataFrame, order_payments: DataFrame, order_reviews: DataFrame,
                    customers: DataFrame, sellers: DataFrame, score_from: dt.date = dt.date(2018, 6, 1)) -> DataFrame:
    """``risk`` of a bad review for delivered orders purchased from ``score_from`` on, beside what became of it.

    ``low_review`` is 1 where the order's lowest score is 2 or less; an order
    without reviews counts as content. It is joined to the scored orders only after
    their risk is known.
    """
    orders, traits = delivery_traits(shop_orders, order_items, order_payments, customers, sellers)
    start = ts_literal(score_from.year, score_from.month, score_from.day)
    label = F.coalesce("low_review", F.lit(0)).alias("low_review")
    outcomes = low_reviews(order_reviews)
    past = orders.where(F.col("order_purchase_timestamp") < start).join(outcomes, "order_id", "left").select(*traits, label)
    scored = orders.where(F.col("order_purchase_timestamp") >= start).select("order_id", _risk(past, traits).alias("risk"))
    return scored.join(outcomes, "order_id", "left").select("order_id", label, "risk")
