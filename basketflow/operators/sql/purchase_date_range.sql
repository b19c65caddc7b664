-- Latest and earliest purchase.
SELECT max(order_purchase_timestamp) AS last_order, min(order_purchase_timestamp) AS first_order FROM shop_orders
