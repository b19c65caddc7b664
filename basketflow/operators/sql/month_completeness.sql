-- Orders and revenue of October 2018, all statuses; no row when empty.
SELECT count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month
FROM master_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2018-10-01' AND order_purchase_timestamp < TIMESTAMP '2018-11-01'
GROUP BY 3, 4
