-- Delivered orders and revenue per state and city, whatever the case, accents or padding of its name.
WITH k AS (
    SELECT customer_state, customer_city, order_id, price, freight_value,
           trim(regexp_replace(lower(replace(customer_city, chr(160), ' ')), ' +', ' ', 'g')) AS spelling
    FROM master_orders
    WHERE order_status = 'delivered' AND customer_city IS NOT NULL
)
SELECT customer_state, min(spelling) AS city, count(DISTINCT order_id) AS delivered_orders,
       CAST(round(sum(price + freight_value), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_city) AS spellings
FROM k GROUP BY customer_state, strip_accents(spelling)
