"""Whole runs: raw exports to raw tables, the stored fact table, the reports and
the published customer segments.

The fact table is built once per run and stored; every report and the
segmentation read the stored copy, so the joins run once. Each step replaces
its output tables, so rerunning after a stop at any point gives the same
tables as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import fact, metrics, rfm
from basketflow.schema import FACT_INPUTS
from basketflow.sources import catalog
from basketflow.sources.csv_ingest import ingest_csv
from basketflow.sources.jdbc import write_jdbc
from basketflow.sources.tables import read_fact_inputs

# The fourteen business reports over the fact table, in report order.
BUSINESS_REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("category_revenue", metrics.category_revenue),
    ("category_deep_dive", metrics.category_deep_dive),
    ("delivery_baseline", metrics.delivery_baseline),
    ("state_revenue", metrics.state_revenue),
    ("state_performance", metrics.state_performance),
    ("status_breakdown", metrics.status_breakdown),
    ("seller_state_performance", metrics.seller_state_performance),
    ("payment_breakdown", metrics.payment_breakdown),
    ("monthly_revenue_growth", metrics.monthly_revenue_growth),
    ("month_completeness", metrics.month_completeness),
    ("delivery_bucket_reviews", metrics.delivery_bucket_reviews),
    ("state_delivery_mix", metrics.state_delivery_mix),
    ("state_freight_ratio", metrics.state_freight_ratio),
    ("state_top_categories", metrics.state_top_categories),
)


def store_fact_table(tables: dict[str, DataFrame], namespace: str = catalog.DEFAULT_NAMESPACE) -> DataFrame:
    """Build ``master_orders`` from the raw tables and store it; returns the stored table."""
    return catalog.overwrite_table(fact.master_orders(tables), "master_orders", namespace)


def run_reports(m: DataFrame, namespace: str = catalog.DEFAULT_NAMESPACE,
                store: bool = True) -> dict[str, DataFrame]:
    """Every business report over the fact table ``m``; stored as ``report_<name>``."""
    results = {}
    for name, report in BUSINESS_REPORTS:
        df = report(m)
        results[name] = catalog.overwrite_table(df, f"report_{name}", namespace) if store else df
    return results


def reports_as_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All report rows in one frame: report name and each row as JSON text."""
    frames = [df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
              for name, df in results.items()]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def business_metrics_report(spark: SparkSession, folder: str,
                            namespace: str = catalog.DEFAULT_NAMESPACE) -> DataFrame:
    """Store the fact table once, run all fourteen reports from it, and return
    every report row as (report, JSON row)."""
    m = store_fact_table(read_fact_inputs(spark, folder), namespace)
    return reports_as_rows(run_reports(m, namespace))


def stored_tables(spark: SparkSession, names: tuple[str, ...],
                  namespace: str = catalog.DEFAULT_NAMESPACE) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in names}


def refresh_fact_from_files(spark: SparkSession, files: dict[str, str],
                            namespace: str = catalog.DEFAULT_NAMESPACE) -> DataFrame:
    """Load raw CSV exports, replace the raw tables, then build and store the fact table."""
    ingest_csv(spark, files, namespace).collect()
    return store_fact_table(stored_tables(spark, FACT_INPUTS, namespace), namespace)


def end_to_end_refresh(spark: SparkSession, files: dict[str, str],
                       namespace: str = catalog.DEFAULT_NAMESPACE,
                       jdbc_url: str | None = None, jdbc_table: str = "customer_rfm_segments") -> DataFrame:
    """Raw files to raw tables, fact table, reports and published segments.

    Returns one row per stored output: step, table and its row count.
    """
    loaded = ingest_csv(spark, files, namespace)
    steps = [("load", f"{r['table_name']}", int(r["rows_loaded"])) for r in loaded.collect()]
    m = store_fact_table(stored_tables(spark, FACT_INPUTS, namespace), namespace)
    steps.append(("fact", "master_orders", m.count()))
    for name, df in run_reports(m, namespace).items():
        steps.append(("report", f"report_{name}", df.count()))
    segments = catalog.overwrite_table(rfm.rfm_segments(m), "customer_rfm_segments", namespace)
    steps.append(("segments", "customer_rfm_segments", segments.count()))
    if jdbc_url:
        write_jdbc(segments, jdbc_url, jdbc_table)
        steps.append(("publish", jdbc_table, segments.count()))
    return spark.createDataFrame(steps, "step string, table_name string, row_count bigint")
