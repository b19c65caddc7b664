-- Per order: greatest product and seller ids, summed price and freight.
SELECT order_id, max(product_id) AS product_id, max(seller_id) AS seller_id,
       CAST(sum(price) AS DECIMAL(22,2)) AS price, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_value
FROM order_items GROUP BY order_id
