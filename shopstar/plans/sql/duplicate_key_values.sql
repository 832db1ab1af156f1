SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'source_config' AS table_name, 'source_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM source_config WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'source_config' AS table_name, 'source_name' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM source_config WHERE source_name IS NOT NULL GROUP BY source_name HAVING count(*) > 1) HAVING count(*) > 0
UNION ALL
SELECT 'watermarks' AS table_name, 'watermark_id' AS column_name, count(*) AS repeated_values, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM watermarks WHERE watermark_id IS NOT NULL GROUP BY watermark_id HAVING count(*) > 1) HAVING count(*) > 0
