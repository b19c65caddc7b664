"""Where new fulfilment centres bring parcels closest to the customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.measures import is_delivered
from basketflow.operators.lanes import EARTH_RADIUS_KM, prefix_locations

# Zip prefixes have five digits, so there can't be more places than this.
MAX_PLACES = 100_000
# Distances that a task works out at once.
BLOCK_CELLS = 2_000_000
# Totals that differ by less than a metre are equal.
TIE_KM = 0.001


def demand_by_prefix(shop_orders: DataFrame, customers: DataFrame, geolocation: DataFrame, served_state: str = "SP") -> DataFrame:
    """Delivered orders per located zip prefix outside the state that is served already."""
    buyers = customers.where(F.col("customer_state") != served_state).select("customer_id", F.col("customer_zip_code_prefix").alias("prefix"))
    orders = shop_orders.where(is_delivered()).join(buyers, "customer_id").groupBy("prefix").agg(F.count("*").alias("orders"))
    return orders.join(prefix_locations(geolocation), "prefix")


def _km(lat: np.ndarray, lng: np.ndarray, to_lat: np.ndarray, to_lng: np.ndarray) -> np.ndarray:
    """Great-circle distances from each point (rows) to each other one (columns), given in radians."""
    half = np.sin((to_lat - lat[:, None]) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(to_lat) * np.sin((to_lng - lng[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def fulfillment_center_sites(shop_orders: DataFrame, customers: DataFrame, geolocation: DataFrame, centers: int = 5) -> DataFrame:
    """The next ``centers`` sites, each where it shortens the way to the nearest centre most, summed over all orders.

    Orders are first counted per zip prefix. These are at most 100,000 places whatever the
    number of orders, so every task gets the whole list (a few MB) and tries its share of them as sites.
    Of equally good sites the smallest prefix opens.
    """
    spark = shop_orders.sparkSession
    places = demand_by_prefix(shop_orders, customers, geolocation).limit(MAX_PLACES + 1).toPandas().sort_values("prefix", ignore_index=True)
    if len(places) > MAX_PLACES:
        raise ValueError(f"more than {MAX_PLACES} zip prefixes: they should have five digits at most")
    lat, lng, orders = np.radians(places["lat"].to_numpy(float)), np.radians(places["lng"].to_numpy(float)), places["orders"].to_numpy(float)
    nearest = np.full(len(places), np.inf)
    opened: list[tuple[int, int, float, float, float]] = []
    tasks = spark.sparkContext.defaultParallelism

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sites = batch["id"].to_numpy()
            for part in np.array_split(sites, -(-len(sites) * len(lat) // BLOCK_CELLS)):
                km = np.minimum(_km(lat[part], lng[part], lat, lng), nearest)
                yield pd.DataFrame({"id": part, "km": km @ orders})

    for number in range(1, min(centers, len(places)) + 1):
        used = [i for _, i, *_ in opened]
        tried = spark.range(0, len(places), 1, tasks).where(~F.col("id").isin(used)).mapInPandas(totals, "id long, km double").toPandas()
        best = int(tried["id"][tried["km"] < tried["km"].min() + TIE_KM].min())
        nearest = np.minimum(nearest, _km(lat[[best]], lng[[best]], lat, lng)[0])
        opened.append((number, best, float(places["lat"][best]), float(places["lng"][best]), float(nearest @ orders / orders.sum())))
    rows = [(number, int(places["prefix"][i]), *rest) for number, i, *rest in opened]
    return spark.createDataFrame(rows, "opening_order int, zip_code_prefix int, latitude double, longitude double, avg_distance_km double")
