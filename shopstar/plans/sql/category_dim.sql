SELECT category_id, category_name, parent_category_id, true AS is_active,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM categories WHERE category_id IS NOT NULL
