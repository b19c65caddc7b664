-- Orders, and orders without a customer delivery date.
SELECT count(*) AS total_order, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_orders FROM shop_orders
