SELECT 'categories' AS table_name, 'category_name' AS column_name, category_id AS row_id, CAST(length(category_name) AS INTEGER) AS length FROM categories WHERE length(category_name) > 100
UNION ALL SELECT 'categories', 'description', category_id, length(description) FROM categories WHERE length(description) > 500
UNION ALL SELECT 'products', 'product_name', product_id, length(product_name) FROM products WHERE length(product_name) > 255
UNION ALL SELECT 'customers', 'first_name', customer_id, length(first_name) FROM customers WHERE length(first_name) > 100
UNION ALL SELECT 'customers', 'last_name', customer_id, length(last_name) FROM customers WHERE length(last_name) > 100
UNION ALL SELECT 'customers', 'email', customer_id, length(email) FROM customers WHERE length(email) > 255
UNION ALL SELECT 'customers', 'city', customer_id, length(city) FROM customers WHERE length(city) > 100
UNION ALL SELECT 'customers', 'state', customer_id, length(state) FROM customers WHERE length(state) > 100
UNION ALL SELECT 'customers', 'country', customer_id, length(country) FROM customers WHERE length(country) > 100
UNION ALL SELECT 'order_headers', 'order_status', order_id, length(order_status) FROM order_headers WHERE length(order_status) > 50
