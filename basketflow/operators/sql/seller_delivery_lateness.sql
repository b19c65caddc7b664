-- Late share of delivered orders per seller state and purchase month.
WITH g AS (
    SELECT seller_state,
           CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
           count(DISTINCT order_id) AS delivered_orders,
           count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                               THEN order_id END) AS late_orders
    FROM master_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT seller_state, year, month, delivered_orders, late_orders,
       CAST((200 * 100 * late_orders + delivered_orders) // (2 * delivered_orders) AS DOUBLE) / 100 AS pct_late
FROM g
