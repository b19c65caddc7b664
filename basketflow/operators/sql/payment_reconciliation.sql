-- Orders whose payments differ from what their items and freight cost.
SELECT order_id, o.order_status, coalesce(i.n, 0) AS item_lines, coalesce(p.n, 0) AS payments,
       coalesce(i.total, 0) AS billed, coalesce(p.total, 0) AS paid, coalesce(p.total, 0) - coalesce(i.total, 0) AS difference
FROM shop_orders AS o
FULL JOIN (SELECT order_id, count(*) AS n, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total
           FROM order_items GROUP BY order_id) AS i USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS n, sum(coalesce(payment_value, 0)) AS total
           FROM order_payments GROUP BY order_id) AS p USING (order_id)
WHERE coalesce(i.total, 0) <> coalesce(p.total, 0)
