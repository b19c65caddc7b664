-- All eight choices of dimensions over the one-row-per-order fact table.
WITH people AS (SELECT customer_id AS id, customer_unique_id FROM customers)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_state, product_category_name_english,
       grouping(CAST(date_trunc('month', order_purchase_timestamp) AS DATE)) = 1 AS all_months,
       grouping(customer_state) = 1 AS all_states, grouping(product_category_name_english) = 1 AS all_categories,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS persons, coalesce(sum(price + freight_value), 0) AS revenue,
       avg(review_score) AS avg_review, avg(delivery_days) AS avg_delivery_days
FROM master_orders_one_per_order LEFT JOIN people ON id = customer_id
WHERE order_status = 'delivered' AND strftime(order_purchase_timestamp, '%Y-%m') NOT IN ('2018-09', '2018-10', '2018-11', '2018-12')
GROUP BY CUBE (CAST(date_trunc('month', order_purchase_timestamp) AS DATE), customer_state, product_category_name_english)
HAVING count(*) > 0
