-- Rows per raw table.
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
