-- Every state and day beside the orders that are open at its end.
WITH o AS (
    SELECT order_id, customer_state, order_purchase_timestamp AS bought, order_delivered_carrier_date AS carried,
           order_delivered_customer_date AS arrived, CAST(order_estimated_delivery_date AS DATE) AS promised
    FROM shop_orders LEFT JOIN customers USING (customer_id)
    WHERE coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(lower(trim(order_status)), '') = 'delivered' AND order_delivered_customer_date IS NULL)
), d AS (
    SELECT CAST(unnest(generate_series(CAST(min(bought) AS DATE), CAST(greatest(max(bought), max(carried), max(arrived)) AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM o
)
SELECT s.customer_state, d.day, count(o.order_id) AS open_orders,
       count(*) FILTER (WHERE o.carried < d.day + INTERVAL 1 DAY) AS in_transit,
       count(*) FILTER (WHERE o.carried + INTERVAL 480 HOUR <= d.day + INTERVAL 1 DAY) AS long_transit,
       count(*) FILTER (WHERE d.day > o.promised) AS overdue
FROM (SELECT DISTINCT customer_state FROM o) AS s CROSS JOIN d
LEFT JOIN o ON o.customer_state IS NOT DISTINCT FROM s.customer_state AND o.bought < d.day + INTERVAL 1 DAY
    AND (o.arrived IS NULL OR o.arrived >= d.day + INTERVAL 1 DAY)
GROUP BY s.customer_state, d.day
