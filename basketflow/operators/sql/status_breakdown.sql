-- Share of fact rows per order status.
WITH g AS (SELECT order_status, count(*) AS n FROM master_orders GROUP BY order_status),
     t AS (SELECT sum(n) AS total FROM g)
SELECT order_status, CAST((200 * 100 * n + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_orders
FROM g, t
