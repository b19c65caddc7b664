-- Orders per raw status and their share of all orders.
WITH g AS (SELECT order_status, count(*) AS total_orders FROM shop_orders GROUP BY order_status),
     t AS (SELECT sum(total_orders) AS total FROM g)
SELECT order_status, total_orders, CAST((200 * 100 * total_orders + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_orders
FROM g, t
