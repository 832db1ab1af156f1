WITH k AS (
  SELECT 'categories' AS table_name, 'category_id' AS key_columns, category_id AS row_id, [CAST(category_id AS VARCHAR)] AS key FROM categories
  UNION ALL SELECT 'categories', 'category_name', category_id, [category_name] FROM categories
  UNION ALL SELECT 'products', 'product_id', product_id, [CAST(product_id AS VARCHAR)] FROM products
  UNION ALL SELECT 'customers', 'customer_id', customer_id, [CAST(customer_id AS VARCHAR)] FROM customers
  UNION ALL SELECT 'customers', 'email', customer_id, [email] FROM customers
  UNION ALL SELECT 'order_headers', 'order_id', order_id, [CAST(order_id AS VARCHAR)] FROM order_headers
  UNION ALL SELECT 'order_items', 'order_item_id', order_item_id, [CAST(order_item_id AS VARCHAR)] FROM order_items
  UNION ALL SELECT 'source_config', 'source_id', source_id, [CAST(source_id AS VARCHAR)] FROM source_config
  UNION ALL SELECT 'source_config', 'source_name', source_id, [source_name] FROM source_config
  UNION ALL SELECT 'watermarks', 'watermark_id', watermark_id, [CAST(watermark_id AS VARCHAR)] FROM watermarks
  UNION ALL SELECT 'watermarks', 'source_id, watermark_column', watermark_id, [CAST(source_id AS VARCHAR), watermark_column] FROM watermarks
), n AS (
  SELECT table_name, key_columns, row_id, count(*) OVER (
    PARTITION BY table_name, key_columns, lower(regexp_replace(key[1], '^\s+|\s+$', '', 'g')), lower(regexp_replace(key[2], '^\s+|\s+$', '', 'g'))
  ) AS num_rows FROM k
)
SELECT * FROM n WHERE num_rows > 1
