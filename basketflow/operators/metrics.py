"""Business reports over the flat fact table.

Every report is filter, group, then an optional window, sort or limit over the
grouped rows. Windows only ever see aggregated rows (one per status, state,
bucket or month), never fact rows. Exact distinct order counts are planned by
Spark as a two-step aggregation keyed first by (group, order_id), so a hot
group is spread over many tasks before the final count.

Shared measures, in the reports' own words:

- revenue: sum of price + freight_value over fact rows (rows without items add
  nothing; NULL if no row has a price), rounded to 2 decimals;
- orders: count of distinct order_id;
- score and days: mean review_score and mean non-NULL delivery_days.

All rounding is half away from zero from exact values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import (
    any_accents,
    cents,
    city_spelling,
    delivery_bucket,
    distinct_orders,
    gap_bucket,
    is_delivered,
    mean_of,
    mean_parts,
    money_double,
    month_start,
    next_month_start,
    revenue_sum,
    rounded_ratio,
)
from basketflow.schema import MONEY_SUM

DEFAULT_STATES: tuple[str, ...] = ("RJ", "RS")


def _delivered(m: DataFrame) -> DataFrame:
    return m.where(is_delivered())


def category_revenue(m: DataFrame) -> DataFrame:
    """Revenue, orders and review score per English category, largest revenue first."""
    g = (m.where(F.col("product_category_name_english").isNotNull())
         .groupBy("product_category_name_english")
         .agg(revenue_sum().alias("rev"), distinct_orders().alias("total_orders"),
              *mean_parts("score", "review_score")))
    return (g.select("product_category_name_english",
                     money_double("rev").alias("total_revenue"),
                     "total_orders",
                     mean_of("score").alias("avg_review"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_category_name_english")))


def category_deep_dive(m: DataFrame, category: str = "office_furniture") -> DataFrame:
    """Delivery days, review score and orders for one category; always one row."""
    g = (m.where(F.col("product_category_name_english") == F.lit(category))
         .agg(*mean_parts("days", "delivery_days"), *mean_parts("score", "review_score"),
              distinct_orders().alias("total_orders")))
    return g.select(mean_of("days").alias("avg_delivery_days"),
                    mean_of("score").alias("avg_review"), "total_orders")


def delivery_baseline(m: DataFrame) -> DataFrame:
    """Mean delivery days and review score of delivered orders; one row."""
    g = _delivered(m).agg(*mean_parts("days", "delivery_days"), *mean_parts("score", "review_score"))
    return g.select(mean_of("days").alias("overall_avg_delivery"),
                    mean_of("score").alias("overall_avg_review"))


def _state_revenue_groups(m: DataFrame, with_days: bool) -> DataFrame:
    parts = [revenue_sum().alias("rev"), distinct_orders().alias("total_orders"),
             *mean_parts("score", "review_score")]
    if with_days:
        parts += mean_parts("days", "delivery_days")
    return _delivered(m).groupBy("customer_state").agg(*parts)


def _top_by_revenue(g: DataFrame, n: int) -> DataFrame:
    return g.orderBy(F.desc_nulls_last("rev"), F.asc_nulls_first("customer_state")).limit(n)


def state_revenue(m: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customer states by delivered revenue."""
    top = _top_by_revenue(_state_revenue_groups(m, with_days=False), n)
    return top.select("customer_state", money_double("rev").alias("total_revenue"),
                      "total_orders", mean_of("score").alias("avg_review"))


def state_performance(m: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`state_revenue`, with mean delivery days to 4 decimals."""
    top = _top_by_revenue(_state_revenue_groups(m, with_days=True), n)
    return top.select("customer_state", mean_of("days", 4).alias("avg_delivery_days"),
                      money_double("rev").alias("total_revenue"), "total_orders",
                      mean_of("score").alias("avg_review"))


def _share_of_all(g: DataFrame, count_col: str, partition: Sequence[str] = ()) -> DataFrame:
    """Adds ``__total``: the sum of ``count_col`` over aggregated rows of a partition."""
    w = Window.partitionBy(*partition)
    return g.withColumn("__total", F.sum(count_col).over(w))


def status_breakdown(m: DataFrame) -> DataFrame:
    """Share of fact rows per order status (exact text; NULL is a group)."""
    g = _share_of_all(m.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows")), "rows")
    return (g.select("order_status", rounded_ratio(F.col("rows") * 100, "__total").alias("pct_of_orders"))
            .orderBy(F.desc("pct_of_orders"), F.asc_nulls_first("order_status")))


def seller_state_performance(m: DataFrame) -> DataFrame:
    """Orders, revenue, score and delivery days per seller state, including Unknown."""
    g = m.groupBy("seller_state").agg(
        distinct_orders().alias("total_orders"), revenue_sum().alias("rev"),
        *mean_parts("score", "review_score"), *mean_parts("days", "delivery_days"))
    return (g.select("seller_state", "total_orders", money_double("rev").alias("total_revenue"),
                     mean_of("score").alias("avg_review_score"),
                     mean_of("days").alias("avg_delivery_days"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("seller_state")))


def payment_breakdown(m: DataFrame) -> DataFrame:
    """Sum of payment_value per payment type; the NULL type (no payments) is kept."""
    g = m.groupBy("payment_type").agg(F.sum("payment_value").alias("paid"))
    return (g.select("payment_type", money_double("paid").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_type")))


def monthly_revenue_growth(m: DataFrame, cutoff: tuple[int, int] = (2018, 9)) -> DataFrame:
    """Delivered revenue per purchase month, with growth over the preceding row.

    Months of the cutoff year from the cutoff month on are left out (other
    years stay). The filter is a timestamp range, so it reaches the scan. The
    lag window runs over one row per month.
    """
    year, month = cutoff
    ts = F.col("order_purchase_timestamp")
    kept = (ts < month_start(year, month)) | (ts >= month_start(year + 1, 1))
    g = (_delivered(m).where(kept)
         .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
         .agg(revenue_sum().alias("rev")))
    w = Window.orderBy("year", "month")
    rev_c = cents(F.round("rev", 2))
    with_prev = g.select("year", "month", F.round("rev", 2).alias("rev"),
                         rev_c.alias("rev_c"), F.lag(rev_c).over(w).alias("prev_c"))
    growth = rounded_ratio((F.col("rev_c") - F.col("prev_c")) * 100, F.col("prev_c"))
    return (with_prev.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("rev").cast("double").alias("total_revenue"),
        (F.col("prev_c").cast("double") / 100).alias("prev_month_revenue"),
        growth.alias("pct_growth"))
        .orderBy("year", "month"))


def month_completeness(m: DataFrame, year: int = 2018, month: int = 10) -> DataFrame:
    """Orders and revenue of one calendar month, all statuses; no row if empty."""
    ts = F.col("order_purchase_timestamp")
    in_month = (ts >= month_start(year, month)) & (ts < next_month_start(year, month))
    g = (m.where(in_month)
         .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
         .agg(distinct_orders().alias("total_orders"), revenue_sum().alias("rev")))
    return g.select("total_orders", money_double("rev").alias("total_revenue"),
                    F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


def delivery_bucket_reviews(m: DataFrame) -> DataFrame:
    """Review score and orders per delivery-time bucket, delivered orders with known days."""
    g = (_delivered(m).where(F.col("delivery_days").isNotNull())
         .groupBy(delivery_bucket().alias("delivery_bucket"))
         .agg(*mean_parts("score", "review_score"), distinct_orders().alias("total_orders")))
    return (g.select("delivery_bucket", mean_of("score").alias("avg_review_score"), "total_orders")
            .orderBy("delivery_bucket"))


def state_delivery_mix(m: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Delivery-time mix and review score for chosen states, all statuses.

    Unknown delivery days (every undelivered order) fall in the last bucket.
    ``total_orders`` counts fact rows here, not distinct orders.
    """
    g = (m.where(F.col("customer_state").isin(list(states)))
         .groupBy(delivery_bucket().alias("delivery_bucket"), "customer_state")
         .agg(F.count(F.lit(1)).alias("total_orders"), *mean_parts("score", "review_score")))
    g = _share_of_all(g, "total_orders", ["customer_state"])
    return (g.select("delivery_bucket", "customer_state", "total_orders",
                     rounded_ratio(F.col("total_orders") * 100, "__total").alias("pct_of_state_total"),
                     mean_of("score").alias("avg_review"))
            .orderBy("customer_state", "delivery_bucket"))


def state_freight_ratio(m: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Mean freight, mean order price and their ratio x 100 for chosen states.

    The ratio divides the two unrounded means, which have different
    denominators (freight defaults to 0, price stays NULL without items).
    """
    g = (m.where(F.col("customer_state").isin(list(states)))
         .groupBy("customer_state")
         .agg(F.sum(cents("freight_value")).alias("f_n"), F.count("freight_value").alias("f_d"),
              F.sum(cents("price")).alias("p_n"), F.count("price").alias("p_d")))
    ratio = rounded_ratio(F.col("f_n") * F.col("p_d") * 100, F.col("f_d") * F.col("p_n"))
    return (g.select("customer_state",
                     rounded_ratio("f_n", F.col("f_d") * 100).alias("avg_freight"),
                     rounded_ratio("p_n", F.col("p_d") * 100).alias("avg_item_price"),
                     ratio.alias("freight_to_price_ratio"))
            .orderBy("customer_state"))


def state_top_categories(m: DataFrame, states: Sequence[str] = DEFAULT_STATES, n: int = 10) -> DataFrame:
    """Per chosen state, the ``n`` categories with most fact rows (NULL competes)."""
    g = (m.where(F.col("customer_state").isin(list(states)))
         .groupBy("customer_state", "product_category_name_english")
         .agg(F.count(F.lit(1)).alias("total_orders"), *mean_parts("score", "review_score"),
              *mean_parts("days", "delivery_days")))
    w = Window.partitionBy("customer_state").orderBy(
        F.desc("total_orders"), F.asc_nulls_first("product_category_name_english"))
    ranked = g.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    return (ranked.select("customer_state", "product_category_name_english", "total_orders",
                          mean_of("score").alias("avg_review"), mean_of("days").alias("avg_delivery_days"))
            .orderBy(F.asc_nulls_first("customer_state"), F.desc("total_orders"),
                     F.asc_nulls_first("product_category_name_english")))


def category_month_revenue(m: DataFrame) -> DataFrame:
    """Delivered revenue and orders per English category and purchase month."""
    ts = F.col("order_purchase_timestamp")
    g = (_delivered(m).where(F.col("product_category_name_english").isNotNull())
         .groupBy("product_category_name_english", F.year(ts).alias("year"), F.month(ts).alias("month"))
         .agg(revenue_sum().alias("rev"), distinct_orders().alias("total_orders")))
    return (g.select("product_category_name_english", F.col("year").cast("int").alias("year"),
                     F.col("month").cast("int").alias("month"),
                     money_double("rev").alias("total_revenue"), "total_orders")
            .orderBy("product_category_name_english", "year", "month"))


def approx_category_orders(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per category (HyperLogLog++, relative std. error ``rsd``).

    Mergeable sketches need no second shuffle on order_id, unlike the exact count.
    """
    g = (m.where(F.col("product_category_name_english").isNotNull())
         .groupBy("product_category_name_english")
         .agg(F.approx_count_distinct("order_id", rsd).alias("approx_total_orders")))
    return g.select("product_category_name_english",
                    F.col("approx_total_orders").cast("double").alias("approx_total_orders"))


def delivery_days_quantiles_approx(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of the group's rows), so a large state costs no more memory.
    """
    g = (_delivered(m).where(F.col("delivery_days").isNotNull())
         .groupBy("customer_state")
         .agg(F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("q")))
    return g.select("customer_state", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))


def seller_performance(order_items: DataFrame, shop_orders: DataFrame,
                       delivered_only: bool = True) -> DataFrame:
    """Item lines, distinct orders and item revenue per seller over raw item lines.

    Lines are kept by a semi join on the delivered orders. The per-seller sums
    are combined map-side, and the distinct order count is keyed first by
    (seller, order), so the seller holding a large share of lines is spread
    over many tasks.
    """
    items = order_items
    if delivered_only:
        delivered = shop_orders.where(is_delivered()).select("order_id")
        items = items.join(delivered, "order_id", "left_semi")
    line_value = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))
    g = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_items"), distinct_orders().alias("total_orders"),
        F.sum(line_value).alias("rev"))
    return g.select("seller_id", "total_items", "total_orders",
                    F.col("rev").cast("decimal(22,2)").alias("total_revenue"))


def one_time_buyer_share(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of persons (customer_unique_id) with exactly one delivered order."""
    orders = shop_orders.where(is_delivered()).select("order_id", "customer_id")
    persons = (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
               .groupBy("customer_unique_id")
               .agg(F.count_distinct("order_id").alias("n_orders")))
    g = persons.agg(F.count(F.lit(1)).alias("persons"),
                    F.count(F.when(F.col("n_orders") == 1, 1)).alias("one_time_persons"))
    return g.select("persons", "one_time_persons",
                    rounded_ratio(F.col("one_time_persons") * 100, "persons").alias("pct_one_time"))


def seller_delivery_lateness(m: DataFrame) -> DataFrame:
    """Share of delivered orders that reached the customer after the estimated
    date, per seller state and purchase month.

    Delivered orders with a known delivery date count; an order is late when
    its delivery's calendar date is after the estimated date. Orders count once
    whatever their number of review rows.
    """
    ts = F.col("order_purchase_timestamp")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    g = (_delivered(m).where(F.col("order_delivered_customer_date").isNotNull())
         .groupBy("seller_state", F.year(ts).alias("year"), F.month(ts).alias("month"))
         .agg(distinct_orders().alias("delivered_orders"),
              F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders")))
    return (g.select("seller_state", F.col("year").cast("int").alias("year"),
                     F.col("month").cast("int").alias("month"), "delivered_orders", "late_orders",
                     rounded_ratio(F.col("late_orders") * 100, "delivered_orders").alias("pct_late"))
            .orderBy(F.asc_nulls_first("seller_state"), "year", "month"))


def review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Reviews and mean whole days from review creation to its answer, per score.

    Every exported review row counts; rows whose answer is missing or precedes
    the creation add nothing to the mean.
    """
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    days = F.when(answered >= created, F.timestamp_diff("DAY", created, answered))
    g = order_reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), *mean_parts("days", days))
    return (g.select("review_score", "reviews", mean_of("days").alias("avg_response_days"))
            .orderBy(F.asc_nulls_first("review_score")))


def customer_city_revenue(m: DataFrame) -> DataFrame:
    """Delivered orders and revenue per customer state and city, with city
    spellings that differ only in case, accents or padding counted together.

    ``city`` is the first of its spellings in lower case, so one without accents
    if there is any; ``spellings`` is the number of distinct raw spellings merged.
    """
    g = (_delivered(m).where(F.col("customer_city").isNotNull())
         .withColumn("spelling", city_spelling("customer_city"))
         .groupBy("customer_state", any_accents("spelling").alias("any_spelling"))
         .agg(F.min("spelling").alias("city"), distinct_orders().alias("delivered_orders"), revenue_sum().alias("rev"),
              F.count_distinct("customer_city").alias("spellings")))
    return (g.select("customer_state", "city", "delivered_orders", money_double("rev").alias("total_revenue"),
                     "spellings")
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_state"), "city"))


def repeat_purchase_interval(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Whole days between consecutive delivered orders of the same person
    (customer_unique_id), as a histogram over gap buckets.

    Each (person, order) pair counts once, at the order's earliest purchase
    timestamp; orders without a purchase timestamp or person are left out. A
    person with n such orders contributes n - 1 gaps. ``persons`` counts the
    persons with at least one gap in the bucket.

    Orders are first reduced to one row per person and calendar day (order
    count, first and last timestamp). Two orders on the same day are less than
    a day apart, so the n - 1 gaps inside a day are all 0 whole days, and the
    gap into a later day runs from the previous day's last order to that day's
    first. The only window therefore runs over per-day rows, at most one per
    calendar day per person, so a person with a huge share of the orders
    never gathers their order rows into one task.
    """
    ts = F.col("ts")
    orders = (shop_orders.where(is_delivered() & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("ts")))
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    per_order = (orders.join(persons, "customer_id", "inner")
                 .groupBy("customer_unique_id", "order_id").agg(F.min(ts).alias("ts")))
    per_day = (per_order.groupBy("customer_unique_id", F.to_date(ts).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))
    previous_last = F.lag("last_ts").over(Window.partitionBy("customer_unique_id").orderBy("day"))
    per_day = per_day.select("customer_unique_id", "n",
                             F.timestamp_diff("DAY", previous_last, F.col("first_ts")).alias("across"))
    across = F.col("across")
    # Each per-day row yields up to two weighted gaps: the one from the
    # previous day and the n - 1 gaps of 0 days inside the day.
    gap = "struct<gaps:bigint,days:bigint>"
    kinds = F.array(F.when(across.isNotNull(), F.struct(F.lit(1).alias("gaps"), across.alias("days"))).cast(gap),
                    F.when(F.col("n") > 1, F.struct((F.col("n") - 1).alias("gaps"), F.lit(0).alias("days"))).cast(gap))
    gaps = (per_day.select("customer_unique_id", F.explode(kinds).alias("g"))
            .where(F.col("g").isNotNull()).select("customer_unique_id", "g.gaps", "g.days"))
    rank, label = gap_bucket("days")
    g = (gaps.groupBy(rank.alias("bucket_order"), label.alias("gap_bucket"))
         .agg(F.sum("gaps").alias("gaps"), F.count_distinct("customer_unique_id").alias("persons"),
              F.sum(F.col("gaps") * F.col("days")).alias("days__n"), F.sum("gaps").alias("days__d")))
    return (g.select(F.col("bucket_order").cast("int").alias("bucket_order"), "gap_bucket", "gaps", "persons",
                     mean_of("days").alias("avg_gap_days"))
            .orderBy("bucket_order"))


def payment_installment_mix(order_payments: DataFrame) -> DataFrame:
    """Payments per payment type and number of installments.

    Every payment row counts. ``avg_value`` is the mean payment value and
    ``pct_of_type_value`` the group's share of its payment type's total value
    (NULL when that total is 0). The share's window runs over the grouped rows,
    one per type and installment count.
    """
    g = order_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), distinct_orders().alias("orders"),
        F.sum("payment_value").alias("paid"), F.sum(cents("payment_value")).alias("c"),
        F.count("payment_value").alias("n"))
    type_total = F.sum("c").over(Window.partitionBy("payment_type"))
    return (g.select("payment_type", "payment_installments", "payments", "orders",
                     money_double("paid").alias("total_value"),
                     rounded_ratio("c", F.col("n") * 100).alias("avg_value"),
                     rounded_ratio(F.col("c") * 100, type_total).alias("pct_of_type_value"))
            .orderBy(F.asc_nulls_first("payment_type"), F.asc_nulls_first("payment_installments")))


def payment_reconciliation(orders: DataFrame, order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from what their items and freight cost.

    An order that only one of the tables knows counts too. The three tables are
    put together and summed up by order, so that there is one shuffle and no join.
    """
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("decimal(12,2)")
    billed = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    lines = [orders.select("order_id", "order_status", F.lit(0), F.lit(0), zero, zero),
             order_items.select("order_id", none, F.lit(1), F.lit(0), billed, zero),
             order_payments.select("order_id", none, F.lit(0), F.lit(1), zero, F.coalesce("payment_value", zero))]
    names = ("order_id", "order_status", "item_lines", "payments", "billed", "paid")
    together = lines[0].union(lines[1]).union(lines[2]).toDF(*names)
    sums = together.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), *[F.sum(c).alias(c) for c in ("item_lines", "payments")],
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("billed", "paid")])
    return sums.where("billed <> paid").withColumn("difference", (F.col("paid") - F.col("billed")).cast(MONEY_SUM))
