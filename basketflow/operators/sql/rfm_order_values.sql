-- Delivered fact rows with each row's value.
SELECT customer_id, order_id, order_purchase_timestamp, price, freight_value,
       CAST(price + freight_value AS DECIMAL(23,2)) AS total_order_value
FROM master_orders WHERE order_status = 'delivered'
