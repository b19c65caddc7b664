-- Delivered revenue and distinct orders per category and purchase month.
SELECT product_category_name_english,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders
FROM master_orders
WHERE order_status = 'delivered' AND product_category_name_english IS NOT NULL
GROUP BY 1, 2, 3
