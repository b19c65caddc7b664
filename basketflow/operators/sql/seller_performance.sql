-- Item lines, distinct orders and item revenue per seller, lines of delivered orders.
SELECT i.seller_id, count(*) AS total_items, count(DISTINCT i.order_id) AS total_orders,
       CAST(sum(i.price + coalesce(i.freight_value, 0)) AS DECIMAL(22,2)) AS total_revenue
FROM order_items i
WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
GROUP BY i.seller_id
