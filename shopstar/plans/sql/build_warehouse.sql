-- uses: star
SELECT 'date_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL SELECT 'category_dim', count(*) FROM categories WHERE category_id IS NOT NULL
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'order_facts', count(*) FROM order_facts
