-- Five exact-match status flags per order.
SELECT order_id,
       CAST(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
       CAST(CASE WHEN order_status = 'invoiced' THEN 1 ELSE 0 END AS INTEGER) AS is_invoiced,
       CAST(CASE WHEN order_status = 'shipped' THEN 1 ELSE 0 END AS INTEGER) AS is_shipped,
       CAST(CASE WHEN order_status = 'processing' THEN 1 ELSE 0 END AS INTEGER) AS is_processing,
       CAST(CASE WHEN order_status = 'unavailable' THEN 1 ELSE 0 END AS INTEGER) AS is_unavailable
FROM shop_orders
