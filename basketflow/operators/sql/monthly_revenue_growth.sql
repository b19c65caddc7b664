-- Delivered revenue per month before September 2018, with growth over the preceding month row.
WITH g AS (
    SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
           CAST(round(sum(price + freight_value), 2) * 100 AS HUGEINT) AS rev_c
    FROM master_orders
    WHERE order_status = 'delivered'
      AND NOT (year(order_purchase_timestamp) = 2018 AND month(order_purchase_timestamp) >= 9)
    GROUP BY 1, 2
), l AS (
    SELECT year, month, rev_c, lag(rev_c) OVER (ORDER BY year, month) AS prev_c FROM g
)
SELECT year, month,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(prev_c AS DOUBLE) / 100 AS prev_month_revenue,
       CASE WHEN prev_c > 0 THEN CAST(sign(rev_c - prev_c) * ((200 * 100 * abs(rev_c - prev_c) + prev_c) // (2 * prev_c)) AS DOUBLE) / 100 END AS pct_growth
FROM l
