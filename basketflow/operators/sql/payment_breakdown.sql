-- Amount paid per payment type, over fact rows.
SELECT payment_type, CAST(round(sum(payment_value), 2) AS DOUBLE) AS total_revenue
FROM master_orders
GROUP BY payment_type
