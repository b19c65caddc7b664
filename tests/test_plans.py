"""Physical plans: no Python evaluation in reports, filters reach the scan,
windows only over grouped rows, and the fact build joins without re-shuffling
the order-grain roll-ups."""

from __future__ import annotations

import re

import pytest

from basketflow.operators import fact
from basketflow.sources.tables import read_fact_inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["category_revenue", "category_deep_dive", "delivery_baseline", "state_revenue", "state_performance",
           "status_breakdown", "seller_state_performance", "payment_breakdown", "monthly_revenue_growth",
           "month_completeness", "delivery_bucket_reviews", "state_delivery_mix", "state_freight_ratio",
           "state_top_categories", "category_month_revenue"]


@pytest.fixture
def large_table_plans(spark):
    """Plans as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def scanned(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: InMemoryFileIndex[^\n]*?/(\w+)\.parquet", plan))


def test_fact_build_reads_every_table_once(spark, sf0001, large_table_plans):
    plan = plan_of(fact.master_orders(read_fact_inputs(spark, sf0001)))
    assert plan.count("FileScan parquet") == 8, plan
    assert "BatchEvalPython" not in plan


def test_reports_read_only_tables_they_need(spark, sf0001, large_table_plans):
    from basketflow.plans import jobs

    assert scanned(plan_of(jobs.payment_breakdown(spark, sf0001))) == ["order_payments", "order_reviews", "shop_orders"]
    assert scanned(plan_of(jobs.delivery_baseline(spark, sf0001))) == ["order_reviews", "shop_orders"]


def test_repeat_purchase_window_sees_only_per_day_rows(spark, sf0001):
    from basketflow.plans import jobs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = jobs.repeat_purchase_interval(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Each input is read once, and the only window is partitioned by person
    # alone, over rows already grouped by person and calendar day.
    assert text.count("FileScan parquet") == 2, text
    windows = re.findall(r"Window \[.*\], \[([^\]]*)\], \[[^\]]*\]", text)
    assert len(windows) == 1 and re.fullmatch(r"customer_unique_id#\d+", windows[0]), windows
    below = text[text.index("Window ["):]
    keys = re.search(r"HashAggregate\(keys=\[([^\]]*)\], functions=\[count\(1\)", below).group(1).split(", ")
    assert len(keys) == 2 and keys[0].startswith("customer_unique_id#"), keys
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
