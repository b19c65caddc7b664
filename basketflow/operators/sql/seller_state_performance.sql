-- Orders, revenue, mean review and mean delivery days per seller state.
SELECT seller_state,
       count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 AS avg_review_score,
       CASE WHEN count(delivery_days) > 0 THEN CAST(sign(sum(delivery_days)) * ((200 * abs(sum(delivery_days)) + count(delivery_days)) // (2 * count(delivery_days))) AS DOUBLE) / 100 END AS avg_delivery_days
FROM master_orders
GROUP BY seller_state
