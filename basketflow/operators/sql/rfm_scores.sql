-- uses: rfm_customer_values
-- Quartile scores: recency reversed (4 most recent), monetary from cents, frequency capped at 4.
WITH e AS (
    SELECT quantile_cont(recency, 0.25) AS r1, quantile_cont(recency, 0.5) AS r2, quantile_cont(recency, 0.75) AS r3,
           quantile_cont(monetary_cents, 0.25) AS m1, quantile_cont(monetary_cents, 0.5) AS m2,
           quantile_cont(monetary_cents, 0.75) AS m3
    FROM rfm_customer_values
)
SELECT customer_id, recency, frequency, monetary,
       CAST(4 - (CAST(recency > r1 AS INTEGER) + CAST(recency > r2 AS INTEGER) + CAST(recency > r3 AS INTEGER)) AS INTEGER) AS r_score,
       CAST(1 + CAST(monetary_cents > m1 AS INTEGER) + CAST(monetary_cents > m2 AS INTEGER) + CAST(monetary_cents > m3 AS INTEGER) AS INTEGER) AS m_score,
       CAST(CASE WHEN frequency IN (1, 2, 3) THEN frequency ELSE 4 END AS INTEGER) AS f_score
FROM rfm_customer_values, e
