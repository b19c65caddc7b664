-- uses: rfm_order_values
-- Per customer record: recency to the snapshot, rows, summed value and that sum in cents.
WITH s AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot_date FROM rfm_order_values),
     c AS (SELECT customer_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS frequency,
                  coalesce(sum(total_order_value), 0) AS m
           FROM rfm_order_values GROUP BY customer_id)
SELECT customer_id, date_sub('day', last_purchase, snapshot_date) AS recency, frequency,
       CAST(m AS DOUBLE) AS monetary, CAST(m * 100 AS BIGINT) AS monetary_cents
FROM c, s
