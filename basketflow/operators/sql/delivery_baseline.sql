-- Mean delivery days and review of delivered orders.
SELECT CASE WHEN count(delivery_days) > 0 THEN CAST(sign(sum(delivery_days)) * ((200 * abs(sum(delivery_days)) + count(delivery_days)) // (2 * count(delivery_days))) AS DOUBLE) / 100 END AS overall_avg_delivery,
       CASE WHEN count(review_score) > 0 THEN CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 END AS overall_avg_review
FROM master_orders
WHERE order_status = 'delivered'
