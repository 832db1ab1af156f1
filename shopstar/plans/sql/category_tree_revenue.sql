-- uses: star
, tree AS (
  SELECT category_id, category_path, category_level FROM (
    WITH RECURSIVE t(category_id, category_path, category_level) AS (
      SELECT category_id, CAST(category_id AS VARCHAR), 1 FROM categories
      WHERE parent_category_id IS NULL AND category_id IS NOT NULL
      UNION ALL
      SELECT c.category_id, t.category_path || '>' || CAST(c.category_id AS VARCHAR), t.category_level + 1
      FROM categories c JOIN t ON c.parent_category_id = t.category_id
    ) SELECT * FROM t)
), own AS (
  SELECT category_id, sum(total_amount) AS revenue, count(*) AS lines FROM order_facts GROUP BY category_id
)
SELECT a.category_id, CAST(a.category_level AS INTEGER) AS category_level,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(18,2)) AS own_revenue,
       CAST(coalesce((SELECT sum(o2.revenue) FROM tree d JOIN own o2 ON o2.category_id = d.category_id
                      WHERE d.category_path = a.category_path OR starts_with(d.category_path, a.category_path || '>')), 0) AS DECIMAL(18,2)) AS subtree_revenue,
       CAST(coalesce((SELECT sum(o2.lines) FROM tree d JOIN own o2 ON o2.category_id = d.category_id
                      WHERE d.category_path = a.category_path OR starts_with(d.category_path, a.category_path || '>')), 0) AS BIGINT) AS subtree_lines
FROM tree a LEFT JOIN own o ON o.category_id = a.category_id
ORDER BY a.category_path
