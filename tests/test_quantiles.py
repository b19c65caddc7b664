"""Exact quantiles and quartile scores against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.operators import rfm


def test_coinciding_edges_raise(spark):
    values = spark.createDataFrame([(f"c{i}", 5, 1, 100.0, 10000) for i in range(8)],
                                   "customer_id string, recency long, frequency long, monetary double, monetary_cents long")
    with pytest.raises(rfm.QuartileEdgeError):
        rfm.rfm_segments_from_values(values).collect()
    assert rfm.rfm_segments_from_values(values, approximate=True, check_edges=False).count() == 8


def test_segment_rules_for_all_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = {(r.r_score, r.f_score, r.m_score): r.seg for r in df.select("*", rfm.segment_expr().alias("seg")).collect()}

    def expected(r, f, m):
        if r == 4 and f >= 2 and m >= 3:
            return "Champions"
        if r >= 3 and f >= 2:
            return "Loyal Customers"
        if r <= 2 and f >= 2:
            return "At Risk"
        if r >= 3 and f == 1:
            return "Recent New Customers"
        return "Lost/One-Time Low Spenders"

    assert got == {t: expected(*t) for t in triples}


def test_frequency_score(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 3, 4, 17)], "frequency long")
    assert [r[0] for r in df.select(rfm.frequency_score()).collect()] == [4, 1, 2, 3, 4, 4]


def test_recency_counts_whole_days(spark):
    import datetime as dt
    rows = [("a", dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
            ("b", dt.datetime(2018, 1, 1, 6), dt.datetime(2018, 1, 3, 5, 59)),
            ("c", dt.datetime(2018, 1, 1, 6), dt.datetime(2018, 1, 3, 6))]
    df = spark.createDataFrame(rows, "k string, a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(F.timestamp_diff("DAY", "a", "b")).collect()]
    assert got == [0, 1, 2]
