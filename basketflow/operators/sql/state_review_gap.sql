WITH input AS (
    SELECT customer_state, review_score, product_category_name_english AS category,
           CASE WHEN delivery_days <= 7 THEN 1 WHEN delivery_days <= 14 THEN 2 WHEN delivery_days <= 21 THEN 3
                WHEN delivery_days <= 28 THEN 4 ELSE 5 END AS bucket
    FROM master_orders
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
), scored AS (
    SELECT *, avg(review_score) OVER (PARTITION BY bucket, category) AS expected FROM input
)
SELECT customer_state, count(*) AS fact_rows, avg(review_score) AS avg_review, avg(expected) AS expected_review,
       CASE WHEN avg(expected) <> 0 THEN 100 * avg(review_score) / avg(expected) END AS review_index
FROM scored
GROUP BY customer_state
