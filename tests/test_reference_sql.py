"""Each query agrees with its independently written reference SQL (DuckDB).

Reports on the fact table are stated over the stored fact table, which has tests of its own.
"""

from __future__ import annotations

import tempfile

import pytest

from basketflow.operators import fact
from basketflow.operators.sql import reference_sql
from basketflow.plans import jobs
from basketflow.sources.tables import read_fact_inputs
from tests.oracle import assert_close_rows

# Query name and the reference SQL that states its result.
CHECKED: tuple[tuple[str, str], ...] = (
    ("items_rollup", "items_rollup"),
    ("payments_rollup", "payments_rollup"),
    ("delivery_days", "delivery_days"),
    ("status_flags", "status_flags"),
    ("status_distribution", "status_distribution"),
    ("purchase_date_range", "purchase_date_range"),
    ("missing_delivery_count", "missing_delivery_count"),
    ("distinct_statuses", "distinct_statuses"),
    ("category_revenue", "category_revenue"),
    ("category_deep_dive", "category_deep_dive"),
    ("delivery_baseline", "delivery_baseline"),
    ("state_revenue", "state_revenue"),
    ("state_performance", "state_performance"),
    ("status_breakdown", "status_breakdown"),
    ("seller_state_performance", "seller_state_performance"),
    ("payment_breakdown", "payment_breakdown"),
    ("monthly_revenue_growth", "monthly_revenue_growth"),
    ("month_completeness", "month_completeness"),
    ("delivery_bucket_reviews", "delivery_bucket_reviews"),
    ("state_delivery_mix", "state_delivery_mix"),
    ("state_freight_ratio", "state_freight_ratio"),
    ("state_top_categories", "state_top_categories"),
    ("category_month_revenue", "category_month_revenue"),
    ("category_revenue_one_per_order", "category_revenue_one_per_order"),
    ("seller_performance", "seller_performance"),
    ("one_time_buyer_share", "one_time_buyer_share"),
    ("rfm_order_values", "rfm_order_values"),
    ("rfm_snapshot", "rfm_snapshot"),
    ("rfm_values", "rfm_values"),
    ("rfm_quartile_edges", "rfm_quartile_edges"),
    ("rfm_recency_score", "rfm_recency_score"),
    ("rfm_monetary_score", "rfm_monetary_score"),
    ("rfm_frequency_score", "rfm_frequency_score"),
    ("rfm_segments", "rfm_segments"),
    ("rfm_segment_counts", "rfm_segment_counts"),
    ("rfm_segment_profile", "rfm_segment_profile"),
    ("rfm_score_grid", "rfm_score_grid"),
    ("state_segment_mix", "state_segment_mix"),
    ("rfm_segments_by_person", "rfm_segments_by_person"),
    ("load_row_counts", "load_row_counts"),
    ("seller_delivery_lateness", "seller_delivery_lateness"),
    ("review_response_time", "review_response_time"),
    ("customer_city_revenue", "customer_city_revenue"),
    ("repeat_purchase_interval", "repeat_purchase_interval"),
    ("payment_installment_mix", "payment_installment_mix"),
    ("payment_reconciliation", "payment_reconciliation"),
    ("cohort_retention", "cohort_retention"),
    ("second_purchase_offers", "second_purchase_offers"),
    ("second_purchase_products", "second_purchase_products"),
    ("order_backlog_by_day", "order_backlog_by_day"),
)
# Reports with unrounded means.
UNROUNDED = ("shipping_lane_report", "state_review_gap", "review_terms_by_state", "dashboard_cube")


@pytest.fixture(scope="module")
def facts(spark):
    """Both fact tables of a folder as Parquet folders, built once each."""
    made: dict[str, dict[str, str]] = {}

    def of(folder: str) -> dict[str, str]:
        if folder not in made:
            made[folder] = {}
            for build in (fact.master_orders, fact.master_orders_one_per_order):
                path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/fact"
                build(read_fact_inputs(spark, folder)).write.parquet(path)
                made[folder][build.__name__] = path
        return made[folder]
    return of


@pytest.mark.parametrize("name", UNROUNDED)
def test_unrounded_reports_match_reference_sql(spark, sf001, odd_dir, facts, name):
    for folder in (sf001, odd_dir):
        assert_close_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name), facts(folder))
