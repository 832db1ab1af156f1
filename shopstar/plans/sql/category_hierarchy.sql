WITH RECURSIVE tree(category_id, category_path, category_level) AS (
  SELECT category_id, CAST(category_id AS VARCHAR), 1 FROM categories
  WHERE parent_category_id IS NULL AND category_id IS NOT NULL
  UNION ALL
  SELECT c.category_id, t.category_path || '>' || CAST(c.category_id AS VARCHAR), t.category_level + 1
  FROM categories c JOIN tree t ON c.parent_category_id = t.category_id
)
SELECT t.category_id, c.category_name, t.category_path, CAST(t.category_level AS INTEGER) AS category_level
FROM tree t JOIN categories c ON t.category_id = c.category_id
ORDER BY t.category_path
