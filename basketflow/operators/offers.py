"""What brings one-time buyers back: discounts, each issued once, and products to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered
from basketflow.operators import rfm
from basketflow.sources import catalog

SEGMENT = "Recent New Customers"
OFFERS = "second_purchase_offers"


def second_purchase_offers(m: DataFrame, customers: DataFrame, below_days: int = 14, discount_pct: int = 15,
                           valid_days: int = 30) -> DataFrame:
    """A discount for every person of the segment of recent new customers whose order came in under ``below_days`` days.

    Such a person has one delivered order, which the offer names. Offers hold from
    the segmentation's snapshot date on. Coinciding quartile edges raise
    :class:`basketflow.operators.rfm.QuartileEdgeError`, as in the segmentation.
    """
    segments = rfm.rfm_segments_by_person(m, customers)
    chosen = segments.where(F.col("customer_segment") == SEGMENT).select("customer_unique_id")
    snapshot = rfm.rfm_snapshot(rfm.person_order_values(m, customers)).first()[0]
    valid_from = F.lit(snapshot.date() if snapshot else None).cast("date")
    quick = m.where(is_delivered() & (F.col("delivery_days") < below_days)).select("customer_id", "order_id", "delivery_days")
    return (quick.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(chosen, "customer_unique_id", "left_semi")
            .select("customer_unique_id", "order_id", "delivery_days", F.lit(discount_pct).alias("discount_pct"),
                    valid_from.alias("valid_from"), F.date_add(valid_from, valid_days).alias("valid_until")))


def issue_offers(offers: DataFrame, name: str = OFFERS, namespace: str = catalog.DEFAULT_NAMESPACE) -> DataFrame:
    """Add the offers to the campaign's table, except for persons who have one there; returns the table.

    Only new offers are written. A run that stopped on the way is simply run again:
    whoever got an offer by then keeps that one.
    """
    spark = offers.sparkSession
    if spark.catalog.tableExists(f"`{namespace}`.`{name}`"):
        issued = spark.table(f"`{namespace}`.`{name}`").select("customer_unique_id")
        return catalog.append_table(offers.join(issued, "customer_unique_id", "left_anti"), name, namespace)
    return catalog.overwrite_table(offers, name, namespace)


def second_purchase_products(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: int = 3) -> DataFrame:
    """For each person with one delivered order, the products that buyers of the same products have most.

    A candidate scores, for each of the person's products, the persons who have both. Equal
    scores go to the product that more persons have, then to the smaller id.

    Buyers of the same products get the same offers, so these are worked out once per set of
    products and then handed to all its buyers: a best-seller costs one ranking, not one per buyer.
    """
    orders = (shop_orders.where(is_delivered()).select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id").select("order_id", "customer_unique_id"))
    once = orders.groupBy("customer_unique_id").agg((F.count("*") == 1).alias("once"))
    # Who has what is read again for every step below.
    has = rfm.keep_rows(orders.join(order_items.select("order_id", "product_id"), "order_id")
                        .select("customer_unique_id", "product_id").distinct().join(once, "customer_unique_id"))
    buyers = (has.where("once")
              .groupBy("customer_unique_id").agg(F.sort_array(F.collect_list("product_id")).alias("owned")))
    owned = buyers.select("owned").distinct().select("owned", F.explode("owned").alias("product_id"))
    has = has.drop("once")
    others = has.join(has.groupBy("customer_unique_id").count().where("count > 1"), "customer_unique_id", "left_semi")
    both = (others.join(owned.select("product_id").distinct(), "product_id", "left_semi")
            .join(others.withColumnRenamed("product_id", "candidate"), "customer_unique_id")
            .where("product_id != candidate").groupBy("product_id", "candidate").agg(F.count("*").alias("persons")))
    scores = (owned.join(both, "product_id").where(~F.array_contains("owned", F.col("candidate")))
              .groupBy("owned", "candidate").agg(F.sum("persons").alias("score")))
    popular = has.groupBy(F.col("product_id").alias("candidate")).agg(F.count("*").alias("owners"))
    best = Window.partitionBy("owned").orderBy(F.desc("score"), F.desc("owners"), "candidate")
    offers = scores.join(popular, "candidate").withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= products)
    return buyers.join(offers, "owned").select("customer_unique_id", "offer_rank", F.col("candidate").alias("product_id"), "score")
