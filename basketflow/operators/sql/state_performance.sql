-- Top ten customer states by delivered revenue, with mean delivery days to 4 places.
SELECT customer_state,
       CASE WHEN count(delivery_days) > 0 THEN CAST(sign(sum(delivery_days)) * ((20000 * abs(sum(delivery_days)) + count(delivery_days)) // (2 * count(delivery_days))) AS DOUBLE) / 10000 END AS avg_delivery_days,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 AS avg_review
FROM master_orders
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY sum(price + freight_value) DESC NULLS LAST, customer_state ASC NULLS FIRST
LIMIT 10
