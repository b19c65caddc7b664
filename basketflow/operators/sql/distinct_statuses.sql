-- The five smallest distinct statuses, NULL first.
SELECT DISTINCT order_status FROM shop_orders ORDER BY order_status ASC NULLS FIRST LIMIT 5
