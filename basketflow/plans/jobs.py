"""Runnable jobs: each takes a session and the folder holding the raw Parquet
tables, and returns the job's result as a DataFrame.

Reports built on the fact table build it lazily from the raw tables here; the
pipelines in :mod:`basketflow.plans.pipeline` store it once and run every
report from the stored copy instead.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import (
    backlog, cohorts, dashboard, fact, lanes, metrics, offers, profile, promises, quality, review_risk, reviews, rfm, sites)
from basketflow.schema import FACT_COLUMNS, ORDER_COLUMNS
from basketflow.sources import catalog
from basketflow.sources.tables import read_fact_inputs, read_table, read_tables


# What reports read of the orders themselves, which needs no join, and of their items' value.
_ORDER = (*ORDER_COLUMNS, "delivery_days")
_VALUE = ("price", "freight_value")


def _fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The fact table, or only the named ``columns`` of it beside those of the orders."""
    return fact.master_orders(read_fact_inputs(spark, folder), columns=(*_ORDER, *columns) if columns else FACT_COLUMNS)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


# Fact table ---------------------------------------------------------------

def master_view(spark: SparkSession, folder: str) -> DataFrame:
    return fact.master_view(read_fact_inputs(spark, folder))


def master_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table and store it as ``master_orders`` (replacing any earlier one)."""
    return catalog.overwrite_table(_fact(spark, folder), "master_orders")


def fill_unknown_seller(spark: SparkSession, folder: str) -> DataFrame:
    view = fact.master_view(read_fact_inputs(spark, folder)).withColumn(
        "review_score", F.coalesce(F.col("review_score"), F.lit(fact.NEUTRAL_REVIEW)).cast("int"))
    return fact.fill_unknown_seller(view)


def master_orders_one_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the one-row-per-order fact table."""
    built = fact.master_orders_one_per_order(read_fact_inputs(spark, folder))
    return catalog.overwrite_table(built, "master_orders_one_per_order")


def items_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return fact.items_rollup(read_table(spark, folder, "order_items")).select(
        "order_id", "product_id", "seller_id", "price", "freight_value")


def payments_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return fact.payments_rollup(read_table(spark, folder, "order_payments"))


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return fact.delivery_days(_orders(spark, folder))


def status_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fact.status_flags(_orders(spark, folder))


# Profiling ----------------------------------------------------------------

def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_preview(_orders(spark, folder), 5)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.status_distribution(_orders(spark, folder))


def purchase_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return profile.purchase_date_range(_orders(spark, folder))


def missing_delivery_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_delivery_count(_orders(spark, folder))


def distinct_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_statuses(_orders(spark, folder), 5)


# Business reports ---------------------------------------------------------

def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_revenue(_fact(spark, folder, *_VALUE, "review_score", "product_category_name_english"))


def category_deep_dive(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_deep_dive(_fact(spark, folder, *_VALUE, "review_score", "product_category_name_english"))


def delivery_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_baseline(_fact(spark, folder, "review_score"))


def state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_revenue(_fact(spark, folder, *_VALUE, "review_score", "customer_state"))


def state_performance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_performance(_fact(spark, folder, *_VALUE, "review_score", "customer_state"))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.status_breakdown(_fact(spark, folder, "review_score"))


def seller_state_performance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_state_performance(_fact(spark, folder, *_VALUE, "review_score", "seller_state"))


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_breakdown(_fact(spark, folder, "payment_type", "payment_value"))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue_growth(_fact(spark, folder, *_VALUE))


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.month_completeness(_fact(spark, folder, *_VALUE))


def delivery_bucket_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_bucket_reviews(_fact(spark, folder, "review_score"))


def state_delivery_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_delivery_mix(_fact(spark, folder, "review_score", "customer_state"))


def state_freight_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_freight_ratio(_fact(spark, folder, *_VALUE, "customer_state"))


def state_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_top_categories(_fact(spark, folder, *_VALUE, "review_score", "customer_state", "product_category_name_english"))


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_month_revenue(_fact(spark, folder, *_VALUE, "product_category_name_english"))


def approx_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_category_orders(_fact(spark, folder, "product_category_name_english"))


def delivery_days_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_days_quantiles_approx(_fact(spark, folder, "customer_state"))


def category_revenue_one_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_revenue(fact.master_orders_one_per_order(read_fact_inputs(spark, folder)))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_performance(read_table(spark, folder, "order_items"), _orders(spark, folder))


def one_time_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.one_time_buyer_share(_orders(spark, folder), read_table(spark, folder, "customers"))


# Customer segmentation ----------------------------------------------------

def _order_values(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_order_values(_fact(spark, folder, *_VALUE))


def rfm_order_values(spark: SparkSession, folder: str) -> DataFrame:
    return _order_values(spark, folder)


def rfm_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_snapshot(_order_values(spark, folder))


def _values(spark: SparkSession, folder: str, keep: bool = True) -> DataFrame:
    return rfm.rfm_values(_order_values(spark, folder), keep=keep)


def rfm_values(spark: SparkSession, folder: str) -> DataFrame:
    return _values(spark, folder, keep=False).drop("monetary_cents")


def rfm_recency_score(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_recency_score(_values(spark, folder))


def rfm_monetary_score(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_monetary_score(_values(spark, folder))


def rfm_frequency_score(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_frequency_score(rfm.customer_totals(_order_values(spark, folder)))


def rfm_quartile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_quartile_edges(_values(spark, folder))


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(_fact(spark, folder, *_VALUE))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment customer records, stored as ``customer_rfm_segments``."""
    return catalog.overwrite_table(_segments(spark, folder), "customer_rfm_segments")


def rfm_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(_fact(spark, folder, *_VALUE), approximate=True)


def rfm_segments_by_person(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments_by_person(_fact(spark, folder, *_VALUE), read_table(spark, folder, "customers"))


def rfm_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segment_counts(_segments(spark, folder))


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segment_profile(_segments(spark, folder))


def rfm_score_grid(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_score_grid(_segments(spark, folder))


def state_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.state_segment_mix(_segments(spark, folder), read_table(spark, folder, "customers"))


# Storage and validation ---------------------------------------------------

def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load_row_counts(read_tables(spark, folder))


def raw_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reviews as ``raw.order_reviews``, replacing any earlier table."""
    return catalog.overwrite_table(read_table(spark, folder, "order_reviews"), "order_reviews", namespace="raw")


def join_key_layout(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.join_key_layout(read_table(spark, folder, "order_items"))


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("shop_orders", "order_items", "order_reviews", "products"))
    return quality.raw_quality_report(spark, tables)


def seller_delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_delivery_lateness(_fact(spark, folder, "seller_state"))


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.review_response_time(read_table(spark, folder, "order_reviews"))


def customer_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_city_revenue(_fact(spark, folder, *_VALUE, "customer_city", "customer_state"))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.repeat_purchase_interval(_orders(spark, folder), read_table(spark, folder, "customers"))


def payment_installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_installment_mix(read_table(spark, folder, "order_payments"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_reconciliation(
        _orders(spark, folder), read_table(spark, folder, "order_items"), read_table(spark, folder, "order_payments"))


# Retention, delivery and reviews -------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(_orders(spark, folder), read_table(spark, folder, "order_items"), read_table(spark, folder, "customers"))


def second_purchase_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Issue the offers that are due and return all that were issued to the buyers of this folder's shop."""
    due = offers.second_purchase_offers(_fact(spark, folder, *_VALUE), read_table(spark, folder, "customers"))
    return offers.issue_offers(due, f"{offers.OFFERS}_{zlib.crc32(folder.encode()):08x}")


def shipping_lane_report(spark: SparkSession, folder: str) -> DataFrame:
    return lanes.shipping_lane_report(**read_tables(
        spark, folder, ("shop_orders", "order_items", "customers", "sellers", "geolocation")))


def state_review_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.state_review_gap(_fact(spark, folder, "review_score", "customer_state", "product_category_name_english"))


def review_terms_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_terms_by_state(**read_tables(spark, folder, ("order_reviews", "shop_orders", "customers")))


def low_review_risk(spark: SparkSession, folder: str) -> DataFrame:
    return review_risk.low_review_risk(**read_tables(
        spark, folder, ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers")))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.segment_migration(_fact(spark, folder, *_VALUE), read_table(spark, folder, "customers"))


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.order_backlog_by_day(_orders(spark, folder), read_table(spark, folder, "customers"))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's totals as ``dashboard_cube``, replacing any earlier ones."""
    columns = (*_ORDER, *_VALUE, "review_score", "customer_state", "product_category_name_english")
    orders = fact.master_orders_one_per_order(read_fact_inputs(spark, folder), columns=columns)
    return catalog.overwrite_table(dashboard.dashboard_cube(orders, read_table(spark, folder, "customers")), "dashboard_cube")


def delivery_promise(spark: SparkSession, folder: str) -> DataFrame:
    return promises.delivery_promise(_orders(spark, folder), read_table(spark, folder, "customers"))


def fulfillment_center_sites(spark: SparkSession, folder: str) -> DataFrame:
    return sites.fulfillment_center_sites(**read_tables(spark, folder, ("shop_orders", "customers", "geolocation")))


def second_purchase_products(spark: SparkSession, folder: str) -> DataFrame:
    return offers.second_purchase_products(**read_tables(spark, folder, ("shop_orders", "order_items", "customers")))
