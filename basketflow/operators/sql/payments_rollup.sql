-- Per order: total paid and the greatest payment type.
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_value, max(payment_type) AS payment_type
FROM order_payments GROUP BY order_id
