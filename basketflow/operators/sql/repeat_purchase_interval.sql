-- Whole days between consecutive delivered orders of each person, bucketed.
WITH po AS (
    SELECT c.customer_unique_id AS person, o.order_id, min(o.order_purchase_timestamp) AS ts
    FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
    GROUP BY c.customer_unique_id, o.order_id
), g AS (
    SELECT person, date_sub('day', lag(ts) OVER (PARTITION BY person ORDER BY ts, order_id), ts) AS days
    FROM po
), b AS (
    SELECT person, days,
           CASE WHEN days <= 0 THEN 1 WHEN days <= 7 THEN 2 WHEN days <= 30 THEN 3 WHEN days <= 90 THEN 4
                WHEN days <= 180 THEN 5 WHEN days <= 365 THEN 6 ELSE 7 END AS bucket_order
    FROM g WHERE days IS NOT NULL
)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order,
       CASE bucket_order WHEN 1 THEN '0 days' WHEN 2 THEN '1-7 days' WHEN 3 THEN '8-30 days'
            WHEN 4 THEN '31-90 days' WHEN 5 THEN '91-180 days' WHEN 6 THEN '181-365 days'
            ELSE '366+ days' END AS gap_bucket,
       count(*) AS gaps, count(DISTINCT person) AS persons,
       CAST(sign(sum(days)) * ((200 * abs(sum(days)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_gap_days
FROM b GROUP BY bucket_order ORDER BY bucket_order
