-- Per state (RJ, RS), the ten categories with most fact rows; NULL category competes.
WITH g AS (
    SELECT customer_state, product_category_name_english, count(*) AS total_orders,
           sum(review_score) AS s, count(review_score) AS c,
           sum(delivery_days) AS ds, count(delivery_days) AS dc
    FROM master_orders
    WHERE customer_state IN ('RJ', 'RS')
    GROUP BY customer_state, product_category_name_english
), r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_state
                                 ORDER BY total_orders DESC, product_category_name_english ASC NULLS FIRST) AS rn
    FROM g
)
SELECT customer_state, product_category_name_english, total_orders,
       CAST(sign(s) * ((200 * abs(s) + c) // (2 * c)) AS DOUBLE) / 100 AS avg_review,
       CASE WHEN dc > 0 THEN CAST(sign(ds) * ((200 * abs(ds) + dc) // (2 * dc)) AS DOUBLE) / 100 END AS avg_delivery_days
FROM r WHERE rn <= 10
