-- Revenue, distinct orders and mean review per English category.
SELECT product_category_name_english,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 AS avg_review
FROM master_orders
WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
