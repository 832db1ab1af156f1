WITH counts AS (
  SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) - count(category_id) AS null_count FROM categories
  UNION ALL SELECT 'categories', 'category_name', count(*) - count(category_name) FROM categories
  UNION ALL SELECT 'products', 'product_id', count(*) - count(product_id) FROM products
  UNION ALL SELECT 'products', 'product_name', count(*) - count(product_name) FROM products
  UNION ALL SELECT 'products', 'category_id', count(*) - count(category_id) FROM products
  UNION ALL SELECT 'products', 'unit_price', count(*) - count(unit_price) FROM products
  UNION ALL SELECT 'products', 'stock_quantity', count(*) - count(stock_quantity) FROM products
  UNION ALL SELECT 'products', 'updated_date', count(*) - count(updated_date) FROM products
  UNION ALL SELECT 'customers', 'customer_id', count(*) - count(customer_id) FROM customers
  UNION ALL SELECT 'customers', 'first_name', count(*) - count(first_name) FROM customers
  UNION ALL SELECT 'customers', 'last_name', count(*) - count(last_name) FROM customers
  UNION ALL SELECT 'customers', 'email', count(*) - count(email) FROM customers
  UNION ALL SELECT 'customers', 'registration_date', count(*) - count(registration_date) FROM customers
  UNION ALL SELECT 'customers', 'updated_date', count(*) - count(updated_date) FROM customers
  UNION ALL SELECT 'order_headers', 'order_id', count(*) - count(order_id) FROM order_headers
  UNION ALL SELECT 'order_headers', 'customer_id', count(*) - count(customer_id) FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_date', count(*) - count(order_date) FROM order_headers
  UNION ALL SELECT 'order_headers', 'total_amount', count(*) - count(total_amount) FROM order_headers
  UNION ALL SELECT 'order_headers', 'last_modified_date', count(*) - count(last_modified_date) FROM order_headers
  UNION ALL SELECT 'order_items', 'order_item_id', count(*) - count(order_item_id) FROM order_items
  UNION ALL SELECT 'order_items', 'order_id', count(*) - count(order_id) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', count(*) - count(product_id) FROM order_items
  UNION ALL SELECT 'order_items', 'quantity', count(*) - count(quantity) FROM order_items
  UNION ALL SELECT 'order_items', 'unit_price', count(*) - count(unit_price) FROM order_items
  UNION ALL SELECT 'order_items', 'item_total', count(*) - count(item_total) FROM order_items
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM counts WHERE null_count > 0
