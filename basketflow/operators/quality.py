"""Validation of the raw tables before the fact build.

Each rule marks offending rows; the rows are written, with the rule name, to a
quarantine table per source table, and the report counts them per rule. A row
may break several rules. All rules always appear in the report, with 0 when
nothing breaks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.catalog import DEFAULT_NAMESPACE, overwrite_table

# Every status the order system is known to write, exactly as written.
KNOWN_STATUSES: tuple[str, ...] = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
)

# (table, rule) pairs in report order.
RULES: tuple[tuple[str, str], ...] = (
    ("shop_orders", "status_null"),
    ("shop_orders", "status_unknown"),
    ("shop_orders", "delivery_before_purchase"),
    ("shop_orders", "delivered_without_date"),
    ("order_items", "freight_missing"),
    ("order_items", "order_unknown"),
    ("order_reviews", "repeated_row"),
    ("order_reviews", "score_out_of_range"),
    ("products", "category_missing"),
)


def order_rules() -> dict[str, Column]:
    status = F.col("order_status")
    delivered_at, purchased_at = F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")
    return {
        "status_null": status.isNull(),
        "status_unknown": status.isNotNull() & ~status.isin(list(KNOWN_STATUSES)),
        "delivery_before_purchase": delivered_at < purchased_at,
        "delivered_without_date": (status == F.lit("delivered")) & delivered_at.isNull(),
    }


def _flagged(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each rule, tagged with the rule; one copy per broken rule."""
    tagged = df.withColumn("__rules", F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (tagged.select(F.explode("__rules").alias("rule"), *df.columns)
            .where(F.col("rule").isNotNull()))


def repeated_rows(df: DataFrame) -> DataFrame:
    """The extra copies of exactly repeated rows (rows minus distinct rows)."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return (counted.select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("__n"))).alias("__copy"))
            .drop("__copy"))


def quarantine_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Offending rows per source table, each with its ``rule``."""
    orders, items = tables["shop_orders"], tables["order_items"]
    reviews, products = tables["order_reviews"], tables["products"]
    known_orders = orders.select("order_id").where(F.col("order_id").isNotNull())
    unknown = items.join(known_orders, "order_id", "left_anti").select(F.lit("order_unknown").alias("rule"),
                                                                      *items.columns)
    score = F.col("review_score")
    return {
        "shop_orders": _flagged(orders, order_rules()),
        "order_items": _flagged(items, {"freight_missing": F.col("freight_value").isNull()})
        .unionByName(unknown),
        "order_reviews": repeated_rows(reviews).select(F.lit("repeated_row").alias("rule"), *reviews.columns)
        .unionByName(_flagged(reviews, {"score_out_of_range": score.isNull() | ~score.between(1, 5)})),
        "products": _flagged(products, {"category_missing": F.col("product_category_name").isNull()}),
    }


def raw_quality_report(spark: SparkSession, tables: dict[str, DataFrame],
                       namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the quarantines and count offending rows per (table, rule)."""
    counts = None
    for table, bad in quarantine_frames(tables).items():
        stored = overwrite_table(bad, f"{table}_quarantine", namespace)
        c = stored.groupBy("rule").agg(F.count(F.lit(1)).alias("bad_rows")).select(
            F.lit(table).alias("table_name"), "rule", "bad_rows")
        counts = c if counts is None else counts.unionByName(c)
    rules = spark.createDataFrame(list(RULES), "table_name string, rule string")
    return (rules.join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")))
