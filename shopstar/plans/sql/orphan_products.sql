SELECT p.product_id, p.product_name, p.category_id
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
