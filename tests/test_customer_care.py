"""Retention, offers, lanes, review words and review risk: laws and small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from basketflow.operators import lanes, review_risk, reviews
from basketflow.operators.cohorts import cohort_retention
from basketflow.operators.offers import issue_offers
from basketflow.plans import jobs
from basketflow.sources.tables import read_table
from tests.golden import golden_tables


def test_cohorts_add_up_to_all_orders_and_start_complete(spark, sf001):
    rows = jobs.cohort_retention(spark, sf001).collect()
    assert all(r["pct_active"] == 100 and r["active_persons"] == r["cohort_persons"] for r in rows if r["month_number"] == 0)
    known = read_table(spark, sf001, "customers").select("customer_id")
    orders = read_table(spark, sf001, "shop_orders").where(
        "order_status = 'delivered' and not (year(order_purchase_timestamp) = 2018 and month(order_purchase_timestamp) >= 9)")
    assert sum(r["total_orders"] for r in rows) == orders.join(known, "customer_id").count()


def test_cohorts_of_the_golden_orders(spark):
    t = golden_tables(spark)
    got = [tuple(r)[:6] for r in cohort_retention(t["shop_orders"], t["order_items"], t["customers"]).collect()]
    day = dt.date
    assert got == [(day(2018, 1, 1), 0, 2, 2, 100.0, 2), (day(2018, 3, 1), 0, 2, 2, 100.0, 2), (day(2018, 6, 1), 0, 1, 1, 100.0, 1),
                   (day(2018, 6, 1), 1, 1, 1, 100.0, 1), (day(2018, 8, 1), 0, 2, 2, 100.0, 2)]


def test_offers_are_issued_once(spark):
    # Made-up offers of two days; b is due on both.
    first = spark.createDataFrame([("a", 1), ("b", 1)], "customer_unique_id string, day int")
    later = spark.createDataFrame([(2, "b"), (2, "c")], "day int, customer_unique_id string")
    assert issue_offers(first, "offers", "offer_test").count() == 2
    for _ in range(2):
        got = issue_offers(later, "offers", "offer_test").collect()
        assert sorted(map(tuple, got)) == [("a", 1), ("b", 1), ("c", 2)]


def test_expected_reviews_have_the_mean_of_the_actual_ones(spark, sf001):
    rows = jobs.state_review_gap(spark, sf001).collect()
    actual, expected = (sum(r["fact_rows"] * r[c] for r in rows) for c in ("avg_review", "expected_review"))
    assert actual == pytest.approx(expected)


def test_prefixes_lie_at_medians_of_distinct_points(spark):
    nan = float("nan")
    points = [(1, 10.0, 1.0), (1, 10.0, 1.0), (1, 20.0, 2.0), (1, 20.0, 4.0), (2, 5.0, 5.0), (2, 91.0, 5.0), (2, nan, 5.0), (3, 0.0, 181.0)]
    table = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    assert sorted(map(tuple, lanes.prefix_locations(table).collect())) == [(1, 20.0, 2.0), (2, 5.0, 5.0)]
    places = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (90.0, 3.0, -90.0, 8.0), (7.0, 7.0, 7.0, 7.0), (None, 0.0, 0.0, 0.0)],
                                   "a double, b double, c double, d double")
    got = [r[0] for r in places.select(lanes.distance_km(*map(F.col, "abcd"))).collect()]
    assert got[:3] == pytest.approx([math.pi * 6371, math.pi * 6371, 0]) and got[3] is None


def test_review_words_keep_accents_and_count_once(spark):
    # Made-up reviews: the first one is exported twice, the last one has no known order.
    messages = [("r1", "o1", 5, "Ótimo, ótimo! ñao"), ("r1", "o1", 5, "Ótimo, ótimo! ñao"), ("r2", "o1", 2, "otimo 2x ok"),
                ("r3", "o1", 2, "..."), ("r4", "o1", 1, None), ("r5", "o9", 3, "ok")]
    table = spark.createDataFrame(messages, "review_id string, order_id string, review_score int, review_comment_message string")
    orders = spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    got = {tuple(r) for r in reviews.review_terms_by_state(table, orders, customers).collect()}
    assert got == {("SP", "ótimo", 1, 5.0, 3.0), ("SP", "ñao", 1, 5.0, 3.0), ("SP", "otimo", 1, 2.0, 3.0), ("SP", "2x", 1, 2.0, 3.0),
                   ("SP", "ok", 1, 2.0, 3.0), (None, "ok", 1, 3.0, 3.0)}


@pytest.mark.parametrize("scale,gain", [("sf001", 0.0), ("sf01", 0.05)])
def test_review_risk_beats_a_constant(spark, sf001, scale, gain):
    folder = sf001 if scale == "sf001" else sf001.replace("sf0.01", "sf0.1")
    past = (read_table(spark, folder, "shop_orders")
            .where("order_status = 'delivered' and order_delivered_customer_date is not null and order_purchase_timestamp < '2018-06-01'")
            .join(review_risk.low_reviews(read_table(spark, folder, "order_reviews")), "order_id", "left"))
    share = past.agg(F.avg(F.coalesce("low_review", F.lit(0)))).first()[0]
    scored = jobs.low_review_risk(spark, folder)
    error = lambda guess: F.avg((guess - F.col("low_review")) ** 2)
    n, own, constant, unknown = scored.agg(F.count("*"), error(F.col("risk")), error(F.lit(share)), F.count_if(
        F.col("risk").isNull() | ~F.col("risk").between(0, 1))).first()
    assert n >= 500 and unknown == 0 and own < (1 - gain) * constant


def test_review_risk_does_not_depend_on_reviews_of_scored_orders(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers")}
    newer = tables["shop_orders"].where("order_purchase_timestamp >= '2018-06-01'")
    without = tables | {"order_reviews": tables["order_reviews"].join(newer, "order_id", "left_anti")}
    rows = [{r["order_id"]: r["risk"] for r in review_risk.low_review_risk(**t).collect()} for t in (tables, without)]
    assert rows[0] == pytest.approx(rows[1])


def test_review_risk_without_past_orders(spark):
    t = golden_tables(spark)
    names = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers")
    rows = review_risk.low_review_risk(**{k: t[k] for k in names}, score_from=dt.date(2018, 1, 1)).collect()
    assert len(rows) == 8 and {r["risk"] for r in rows} == {0.5}
    assert {r["order_id"] for r in rows if r["low_review"]} == {"o02", "o07", "o08"}
