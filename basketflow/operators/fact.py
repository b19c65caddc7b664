"""Building the flat fact table of orders.

Items and payments are rolled up to one row per order before they are joined,
and the product, category and seller lookups are made on that order-grain
roll-up, so orders without items never carry NULL keys into a join. Reviews
are joined without aggregation: an order with two reviews gives two fact rows.

Join plan: orders meet customers on ``customer_id`` first (both order grain),
then the item roll-up, payment roll-up and reviews on ``order_id``. The roll-ups
come out of their aggregation already hash-partitioned by ``order_id``, so the
``order_id`` joins share one partitioning. Dimension sides are broadcast
by the optimizer only when their measured size is under the broadcast
threshold; otherwise they are sort-merge joined, and adaptive execution splits
skewed partitions (one seller holds a large share of item lines).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import floor_div
from basketflow.schema import FACT_COLUMNS, MONEY_SUM, ORDER_COLUMNS

# The statuses that get a 0/1 flag column, with the flag names.
STATUS_FLAGS: tuple[tuple[str, str], ...] = (
    ("is_delivered", "delivered"),
    ("is_invoiced", "invoiced"),
    ("is_shipped", "shipped"),
    ("is_processing", "processing"),
    ("is_unavailable", "unavailable"),
)

NEUTRAL_REVIEW = 3
UNKNOWN_SELLER = "Unknown"


def items_rollup(order_items: DataFrame) -> DataFrame:
    """One row per order: summed price and freight, greatest product and seller.

    The two greatest ids are chosen independently, so they may come from
    different item lines. Freight is the sum of non-NULL values (NULL if all
    are NULL); every line counts, repeated lines included.
    """
    return order_items.groupBy("order_id").agg(
        F.max("product_id").alias("product_id"),
        F.max("seller_id").alias("seller_id"),
        F.sum("price").cast(MONEY_SUM).alias("price"),
        F.sum("freight_value").cast(MONEY_SUM).alias("freight_value"),
    )


def payments_rollup(order_payments: DataFrame) -> DataFrame:
    """One row per order: total paid and the greatest payment type by code point."""
    return order_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY_SUM).alias("payment_value"),
        F.max("payment_type").alias("payment_type"),
    )


def delivery_days_expr(purchase: str = "order_purchase_timestamp",
                       delivered: str = "order_delivered_customer_date") -> Column:
    """Calendar days from purchase to delivery.

    NULL if either time is missing or the delivery instant precedes the
    purchase instant; a delivery later on the purchase day gives 0.
    """
    start, end = F.col(purchase), F.col(delivered)
    return F.when(end >= start, F.datediff(end, start)).cast("int")


def delivery_days(orders: DataFrame) -> DataFrame:
    """Per order: ``delivery_days`` as in :func:`delivery_days_expr`."""
    return orders.select("order_id", delivery_days_expr().alias("delivery_days"))


def status_flag_exprs(status: str = "order_status") -> list[Column]:
    """Five exact-match 0/1 flags; NULL or any other status gives zeros."""
    s = F.col(status)
    return [F.when(s == F.lit(value), 1).otherwise(0).cast("int").alias(name)
            for name, value in STATUS_FLAGS]


def status_flags(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *status_flag_exprs())


def _item_attributes(tables: dict[str, DataFrame], wanted: Collection[str]) -> DataFrame:
    """Item roll-up with the category translation and seller state, where wanted.

    Translations are joined to products first, at product grain, so the
    order-grain roll-up meets one product lookup instead of two.
    """
    items = items_rollup(tables["order_items"])
    if "product_category_name_english" in wanted:
        translation = tables["category_translation"].select(
            "product_category_name", "product_category_name_english")
        categories = (tables["products"].select("product_id", "product_category_name")
                      .join(translation, "product_category_name", "left")
                      .select("product_id", "product_category_name_english"))
        items = items.join(categories, "product_id", "left")
    if "seller_state" in wanted:
        items = items.join(tables["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
    return items.drop("product_id", "seller_id")


def _order_grain(tables: dict[str, DataFrame], columns: Collection[str]) -> DataFrame:
    """One row per order with those of its customer, item and payment attributes
    that ``columns`` names; tables that have none of them are not read."""
    wanted = set(columns)
    joined = tables["shop_orders"].select(*ORDER_COLUMNS)
    if wanted & {"customer_city", "customer_state"}:
        customers = tables["customers"].select("customer_id", "customer_city", "customer_state")
        joined = joined.join(customers, "customer_id", "left")
    if wanted & {"price", "freight_value", "product_category_name_english", "seller_state"}:
        joined = joined.join(_item_attributes(tables, wanted), "order_id", "left")
    if wanted & {"payment_type", "payment_value"}:
        joined = joined.join(payments_rollup(tables["order_payments"]), "order_id", "left")
    return joined


def attach_reviews(per_order: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order and review row; an order without reviews keeps one
    row with a NULL score.

    Reviews are counted per order and score first, which combines map-side, so
    an order with very many reviews brings a handful of rows to the join. Each
    is then repeated as often as it was counted.
    """
    scores = reviews.groupBy("order_id", F.col("review_score").cast("int").alias("review_score")).agg(
        F.count("*").cast("int").alias("_copies"))
    joined = per_order.join(scores, "order_id", "left")
    copies = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))
    return joined.withColumn("_copy", F.explode(copies)).drop("_copy", "_copies")


def master_view(tables: dict[str, DataFrame], columns: Collection[str] = FACT_COLUMNS) -> DataFrame:
    """Orders flattened with items, payments, reviews, customer, category and seller.

    One row per order and review row (an order without reviews gives one row).
    Freight and payment default to 0; price, review score and seller state stay
    NULL where nothing is found. With ``columns``, only these are built, and
    only the tables that they come from are joined.
    """
    joined = attach_reviews(_order_grain(tables, columns), tables["order_reviews"])
    zero = F.lit(0).cast(MONEY_SUM)
    made = {name: F.coalesce(F.col(name), zero).alias(name) for name in ("freight_value", "payment_value")}
    made["delivery_days"] = delivery_days_expr().alias("delivery_days")
    made |= {name: flag for (name, _), flag in zip(STATUS_FLAGS, status_flag_exprs())}
    return joined.select(*[made.get(name, F.col(name)) for name in FACT_COLUMNS if name in columns])


def fill_unknown_seller(fact: DataFrame, label: str = UNKNOWN_SELLER) -> DataFrame:
    """Replace a NULL ``seller_state`` with ``label``; every other value stays."""
    return fact.withColumn("seller_state", F.coalesce(F.col("seller_state"), F.lit(label)))


def master_orders(tables: dict[str, DataFrame], neutral_review: int = NEUTRAL_REVIEW,
                  unknown_label: str = UNKNOWN_SELLER, columns: Collection[str] = FACT_COLUMNS) -> DataFrame:
    """The fact table all reports read: the view with a missing review set to
    ``neutral_review`` and a missing seller state labelled ``unknown_label``.

    A report that reads only some ``columns`` can name them, which saves the
    joins that the others need.
    """
    view = master_view(tables, columns)
    if "review_score" in columns:
        view = view.withColumn("review_score", F.coalesce(F.col("review_score"), F.lit(neutral_review)).cast("int"))
    return fill_unknown_seller(view, unknown_label) if "seller_state" in columns else view


def review_per_order(order_reviews: DataFrame) -> DataFrame:
    """One score per order: the mean of its distinct review rows, halves rounded up.

    Exact repeats are removed on all columns first (combined map-side and
    spread by the whole row, so an order with very many reviews does not land
    in one task), then scores are summed and counted per order.
    """
    distinct_rows = order_reviews.dropDuplicates()
    per_order = distinct_rows.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    n, d = F.col("score_sum"), F.col("score_n")
    # Halves up: floor((2n + d) / 2d).
    rounded = F.when(d > 0, floor_div(n * 2 + d, d * 2))
    return per_order.select("order_id", rounded.cast("int").alias("review_score"))


def master_orders_one_per_order(tables: dict[str, DataFrame],
                                neutral_review: int = NEUTRAL_REVIEW,
                                unknown_label: str = UNKNOWN_SELLER,
                                columns: Collection[str] = FACT_COLUMNS) -> DataFrame:
    """As :func:`master_orders`, but one row per order: reviews averaged first."""
    per_order = dict(tables)
    per_order["order_reviews"] = review_per_order(tables["order_reviews"])
    return master_orders(per_order, neutral_review, unknown_label, columns)
