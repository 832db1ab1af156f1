SELECT p.product_id, p.product_name, p.category_id, c.category_name, p.unit_price AS list_price,
       true AS is_active, DATE '2025-01-01' AS effective_date, CAST(NULL AS DATE) AS end_date
FROM products p JOIN categories c ON p.category_id = c.category_id
