-- Calendar days from purchase to delivery, NULL when unknown or impossible.
SELECT order_id,
       CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
            THEN CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER)
       END AS delivery_days
FROM shop_orders
