-- uses: rfm_order_values
-- Segments keyed by the person (customer_unique_id).
WITH v AS (
    SELECT c.customer_unique_id, r.order_purchase_timestamp, r.total_order_value
    FROM rfm_order_values r JOIN customers c ON c.customer_id = r.customer_id
), s AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot_date FROM v),
p AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS frequency,
           coalesce(sum(total_order_value), 0) AS m
    FROM v GROUP BY customer_unique_id
), cv AS (
    SELECT customer_unique_id, date_sub('day', last_purchase, snapshot_date) AS recency, frequency,
           CAST(m AS DOUBLE) AS monetary, CAST(m * 100 AS BIGINT) AS monetary_cents
    FROM p, s
), e AS (
    SELECT quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.5) AS r2, quantile_cont(recency, 0.75) AS r3,
           quantile_cont(monetary_cents, 0.25) AS m1, quantile_cont(monetary_cents, 0.5) AS m2,
           quantile_cont(monetary_cents, 0.75) AS m3
    FROM cv
), sc AS (
    SELECT customer_unique_id, recency, frequency, monetary,
           CAST(4 - (CAST(recency > r1 AS INTEGER) + CAST(recency > r2 AS INTEGER) + CAST(recency > r3 AS INTEGER)) AS INTEGER) AS r_score,
           CAST(1 + CAST(monetary_cents > m1 AS INTEGER) + CAST(monetary_cents > m2 AS INTEGER) + CAST(monetary_cents > m3 AS INTEGER) AS INTEGER) AS m_score,
           CAST(CASE WHEN frequency IN (1, 2, 3) THEN frequency ELSE 4 END AS INTEGER) AS f_score
    FROM cv, e
)
SELECT customer_unique_id, recency, frequency, monetary, r_score, m_score, f_score,
       CASE WHEN r_score = 4 AND f_score >= 2 AND m_score >= 3 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
            WHEN r_score >= 3 AND f_score = 1 THEN 'Recent New Customers'
            ELSE 'Lost/One-Time Low Spenders' END AS customer_segment
FROM sc
