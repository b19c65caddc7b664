-- uses: rfm_customer_values
-- Linear-interpolation quartile edges of recency and of monetary (from cents).
SELECT 'recency' AS measure, 0.0 AS p, CAST(quantile_cont(recency, 0.0) AS DOUBLE) AS edge FROM rfm_customer_values
UNION ALL SELECT 'recency', 0.25, quantile_cont(recency, 0.25) FROM rfm_customer_values
UNION ALL SELECT 'recency', 0.5, quantile_cont(recency, 0.5) FROM rfm_customer_values
UNION ALL SELECT 'recency', 0.75, quantile_cont(recency, 0.75) FROM rfm_customer_values
UNION ALL SELECT 'recency', 1.0, quantile_cont(recency, 1.0) FROM rfm_customer_values
UNION ALL SELECT 'monetary', 0.0, quantile_cont(monetary_cents, 0.0) / 100 FROM rfm_customer_values
UNION ALL SELECT 'monetary', 0.25, quantile_cont(monetary_cents, 0.25) / 100 FROM rfm_customer_values
UNION ALL SELECT 'monetary', 0.5, quantile_cont(monetary_cents, 0.5) / 100 FROM rfm_customer_values
UNION ALL SELECT 'monetary', 0.75, quantile_cont(monetary_cents, 0.75) / 100 FROM rfm_customer_values
UNION ALL SELECT 'monetary', 1.0, quantile_cont(monetary_cents, 1.0) / 100 FROM rfm_customer_values
