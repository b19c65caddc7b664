"""Queries without one fixed answer, checked against brute-force results and
the bounds they promise; and properties that must hold for any input order."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketflow.operators import fact, metrics, rfm
from basketflow.plans import jobs
from basketflow.sources.tables import read_fact_inputs


@pytest.fixture(scope="module")
def m(spark, sf001):
    return fact.master_orders(read_fact_inputs(spark, sf001)).cache()


def test_approx_category_orders_within_five_percent(m):
    exact = {r[0]: r[1] for r in m.where(F.col("product_category_name_english").isNotNull())
             .groupBy("product_category_name_english").agg(F.count_distinct("order_id")).collect()}
    approx = {r[0]: r[1] for r in metrics.approx_category_orders(m).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)


def test_delivery_day_quantiles_within_rank_error(m):
    rows = (m.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
            .select("customer_state", "delivery_days").toPandas())
    got = {r.customer_state: (r.p50_days, r.p90_days) for r in metrics.delivery_days_quantiles_approx(m).collect()}
    assert set(got) == set(rows["customer_state"].unique())
    for state, group in rows.groupby("customer_state", dropna=False):
        values = np.sort(group["delivery_days"].to_numpy())
        n = len(values)
        for q, v in zip((0.5, 0.9), got[state]):
            below, at_or_below = int((values < v).sum()), int((values <= v).sum())
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (state, q, v)


def test_approx_segments_follow_their_scores(spark, sf001, m):
    approx = jobs.rfm_segments_approx(spark, sf001).toPandas()
    exact = jobs.rfm_segments(spark, sf001).toPandas()
    merged = approx.merge(exact, on="customer_id", suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(approx)
    for c in ("recency", "frequency", "monetary", "f_score"):
        assert (merged[c] == merged[f"{c}_exact"]).all()
    assert (merged["r_score"] - merged["r_score_exact"]).abs().max() <= 1
    assert (merged["m_score"] - merged["m_score_exact"]).abs().max() <= 1
    again = spark.createDataFrame(approx[["r_score", "f_score", "m_score"]]).select(rfm.segment_expr()).toPandas()
    assert list(again.iloc[:, 0]) == list(approx["customer_segment"])


def test_scores_match_pandas_qcut(spark, sf001):
    values = rfm.rfm_values(rfm.rfm_order_values(fact.master_orders(read_fact_inputs(spark, sf001))))
    scored = rfm.rfm_segments_from_values(values).toPandas()
    pdf = values.toPandas().set_index("customer_id").loc[scored["customer_id"]]
    r = pd.qcut(pdf["recency"], 4, labels=[4, 3, 2, 1]).astype(int).to_numpy()
    mq = pd.qcut(pdf["monetary_cents"], 4, labels=[1, 2, 3, 4]).astype(int).to_numpy()
    assert (scored["r_score"].to_numpy() == r).all()
    assert (scored["m_score"].to_numpy() == mq).all()


def test_table_preview_rows_come_from_the_table(spark, sf001):
    preview = jobs.table_preview(spark, sf001)
    rows = preview.collect()
    assert len(rows) == 5
    table = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert preview.exceptAll(table).count() == 0


def test_fact_rows_are_orders_times_reviews(spark, sf001, m):
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet").groupBy("order_id").count()
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id")
    expected = (orders.join(reviews, "order_id", "left")
                .select(F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)))).first()[0])
    assert m.count() == expected


def test_segments_cover_every_delivered_customer(spark, sf001, m):
    delivered = m.where(F.col("order_status") == "delivered").select("customer_id").distinct().count()
    counts = rfm.rfm_segment_counts(rfm.rfm_segments(m)).collect()
    assert sum(r.customers for r in counts) == delivered


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tables = read_fact_inputs(spark, sf001)
    shuffled = {k: v.repartition(7).sortWithinPartitions(F.rand(3)) for k, v in tables.items()}
    a = metrics.category_revenue(fact.master_orders(tables)).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = metrics.category_revenue(fact.master_orders(shuffled)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
