-- Persons with a delivered order, and the share with exactly one.
WITH p AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_unique_id
)
SELECT count(*) AS persons, count(*) FILTER (WHERE n = 1) AS one_time_persons,
       CASE WHEN count(*) > 0 THEN CAST((200 * 100 * count(*) FILTER (WHERE n = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_one_time
FROM p
