"""What reviews say by customer state: their words, and scores beyond what delivery and products explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import delivery_bucket, is_delivered

# A letter or decimal digit, with the letters, digits and combining marks that follow it.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def state_review_gap(m: DataFrame) -> DataFrame:
    """Mean review score of each customer state beside the one that its delivery times and categories predict.

    Delivered fact rows with known delivery days count. A row's expected score is
    the mean of all rows with its delivery bucket and category, whatever their
    state. ``review_index`` is 100 times the actual over the expected mean: below
    100, customers are less content than these two explain.

    Fact rows are summed up per state, bucket and category first; the cells' means
    then come from a window over these few rows, in which a missing category is one as well.
    """
    cell = (delivery_bucket().alias("bucket"), "product_category_name_english")
    sums = (m.where(is_delivered() & F.col("delivery_days").isNotNull())
            .groupBy("customer_state", *cell).agg(F.count("*").alias("n"), F.sum("review_score").alias("score")))
    everywhere = Window.partitionBy("bucket", "product_category_name_english")
    mean = F.sum("score").over(everywhere) / F.sum("n").over(everywhere)
    states = (sums.withColumn("expected", F.col("n") * mean).groupBy("customer_state")
              .agg(F.sum("n").alias("fact_rows"), F.sum("score").alias("score"), F.sum("expected").alias("expected")))
    return (states.select("customer_state", "fact_rows", (F.col("score") / F.col("fact_rows")).alias("avg_review"),
                          (F.col("expected") / F.col("fact_rows")).alias("expected_review"),
                          F.when(F.col("expected") != 0, 100 * F.col("score") / F.col("expected")).alias("review_index"))
            .orderBy(F.asc_nulls_first("customer_state")))


def review_terms_by_state(order_reviews: DataFrame, shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How reviews that contain a word score in each customer state, beside the state's mean.

    Review rows with a message count, exact repeats once; a review counts once for
    each of its words. Words are in lower case and keep their accents. Orders or
    customers that are missing give the NULL state.

    A word that very many reviews share is counted in every task before rows move.
    """
    states = shop_orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left").select("order_id", "customer_state")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(TERM), F.lit(0)), F.lower))
    reviews = (order_reviews.where(F.col("review_comment_message").isNotNull()).dropDuplicates()
               .select("order_id", "review_score", words.alias("words")).join(states, "order_id", "left"))
    # The NULL word stands for the review as a whole, so that one pass gives both means.
    counted = (reviews.withColumn("term", F.explode(F.array_append("words", F.lit(None).cast("string"))))
               .groupBy("customer_state", "term")
               .agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_review")))
    whole = counted.where(F.col("term").isNull()).select(
        F.col("customer_state").alias("state"), F.col("avg_review").alias("state_avg_review"))
    return (counted.where(F.col("term").isNotNull())
            .join(F.broadcast(whole), F.col("customer_state").eqNullSafe(F.col("state")))
            .select("customer_state", "term", "reviews", "avg_review", "state_avg_review"))
