"""Shipping lanes: how far, how long and how dear from each seller state to each customer state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered
from basketflow.operators.fact import UNKNOWN_SELLER, delivery_days_expr

EARTH_RADIUS_KM = 6371.0


def prefix_locations(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the medians of latitude and longitude over its distinct points.

    Points that can't lie on Earth are ignored. Each distinct latitude is counted
    before it moves, so a prefix with very many points costs what its different latitudes do.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.where(~F.isnan(lat) & ~F.isnan(lng) & lat.between(-90, 90) & lng.between(-180, 180))
              .select(F.col("geolocation_zip_code_prefix").alias("prefix"), lat.alias("lat"), lng.alias("lng")).distinct())
    return points.groupBy("prefix").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    lat1, lng1, lat2, lng2 = (F.radians(x) for x in (lat1, lng1, lat2, lng2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2)
    # Rounding can take points on opposite sides of Earth past 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def shipping_lane_report(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame,
                         geolocation: DataFrame) -> DataFrame:
    """Shipments, mean distance, delivery days and freight per seller and customer state.

    A shipment is what one seller sends for one delivered order. Sellers that are
    missing count as ``Unknown``, customers that are missing as NULL. Distances are
    between zip prefixes, over the shipments where both are located.

    Shipments are summed up per pair of prefixes before they are located, so the
    map's points meet one row per pair and not one per shipment.
    """
    orders = shop_orders.where(is_delivered()).select("order_id", "customer_id", delivery_days_expr().alias("days"))
    shipments = order_items.groupBy("order_id", "seller_id").agg(F.coalesce(F.sum("freight_value"), F.lit(0)).alias("freight"))
    sent = (shipments.join(orders, "order_id")
            .join(customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("to")), "customer_id", "left")
            .join(sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from")), "seller_id", "left"))
    pairs = sent.groupBy(F.coalesce("seller_state", F.lit(UNKNOWN_SELLER)).alias("seller_state"), "customer_state", "from", "to").agg(
        F.count("*").alias("n"), F.sum("days").alias("days"), F.count("days").alias("n_days"), F.sum("freight").alias("freight"))
    places = prefix_locations(geolocation)
    for end in ("from", "to"):
        pairs = pairs.join(places.select(F.col("prefix").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("lat", "lng")]), end, "left")
    km = distance_km(*[F.col(f"{end}_{c}") for end in ("from", "to") for c in ("lat", "lng")])
    lanes = pairs.withColumn("km", km).groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("shipments"), F.coalesce(F.sum(F.when(F.col("km").isNotNull(), F.col("n"))), F.lit(0)).alias("located_shipments"),
        F.sum(F.col("km") * F.col("n")).alias("km"), *[F.sum(c).alias(c) for c in ("days", "n_days", "freight")])
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))
    return (lanes.select("seller_state", "customer_state", "shipments", "located_shipments",
                         mean("km", "located_shipments").alias("avg_distance_km"), mean("days", "n_days").alias("avg_delivery_days"),
                         mean("freight", "shipments").alias("avg_freight"))
            .orderBy("seller_state", F.asc_nulls_first("customer_state")))
