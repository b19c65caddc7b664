-- Mean delivery days, mean review and distinct orders of one category.
SELECT CASE WHEN count(delivery_days) > 0 THEN CAST(sign(sum(delivery_days)) * ((200 * abs(sum(delivery_days)) + count(delivery_days)) // (2 * count(delivery_days))) AS DOUBLE) / 100 END AS avg_delivery_days,
       CASE WHEN count(review_score) > 0 THEN CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 END AS avg_review,
       count(DISTINCT order_id) AS total_orders
FROM master_orders
WHERE product_category_name_english = 'office_furniture'
