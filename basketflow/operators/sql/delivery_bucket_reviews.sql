-- Mean review and distinct orders per delivery-time bucket, delivered orders with known days.
WITH b AS (
    SELECT CASE WHEN delivery_days <= 7 THEN '01 — 1 to 7 days'
                WHEN delivery_days <= 14 THEN '02 — 8 to 14 days'
                WHEN delivery_days <= 21 THEN '03 — 15 to 21 days'
                WHEN delivery_days <= 28 THEN '04 — 22 to 28 days'
                ELSE '05 — 29+ days' END AS delivery_bucket,
           review_score, order_id
    FROM master_orders
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
)
SELECT delivery_bucket,
       CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 AS avg_review_score,
       count(DISTINCT order_id) AS total_orders
FROM b GROUP BY delivery_bucket
