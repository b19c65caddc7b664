-- Delivery-time mix of RJ and RS, all statuses; unknown days fall in the last bucket.
WITH b AS (
    SELECT CASE WHEN delivery_days <= 7 THEN '01 — 1 to 7 days'
                WHEN delivery_days <= 14 THEN '02 — 8 to 14 days'
                WHEN delivery_days <= 21 THEN '03 — 15 to 21 days'
                WHEN delivery_days <= 28 THEN '04 — 22 to 28 days'
                ELSE '05 — 29+ days' END AS delivery_bucket,
           customer_state, review_score
    FROM master_orders
    WHERE customer_state IN ('RJ', 'RS')
), g AS (
    SELECT delivery_bucket, customer_state, count(*) AS total_orders,
           sum(review_score) AS s, count(review_score) AS c
    FROM b GROUP BY delivery_bucket, customer_state
), t AS (
    SELECT *, sum(total_orders) OVER (PARTITION BY customer_state) AS state_total FROM g
)
SELECT delivery_bucket, customer_state, total_orders,
       CAST((200 * 100 * total_orders + state_total) // (2 * state_total) AS DOUBLE) / 100 AS pct_of_state_total,
       CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 AS avg_review
FROM t
