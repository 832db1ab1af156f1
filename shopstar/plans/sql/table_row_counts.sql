SELECT 'categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
