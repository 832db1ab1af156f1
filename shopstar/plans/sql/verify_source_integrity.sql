WITH sums AS (SELECT order_id, sum(item_total) AS s FROM order_items GROUP BY order_id),
checks AS (
  SELECT 'orphan_orders' AS check_name,
         (SELECT count(*) FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id)) AS findings
  UNION ALL SELECT 'orphan_order_items',
         (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
                                               OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'orphan_products',
         (SELECT count(*) FROM products p WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id))
  UNION ALL SELECT 'negative_amounts',
         (SELECT count(*) FROM order_headers WHERE total_amount < 0)
         + (SELECT count(*) FROM order_items WHERE item_total < 0 AND order_id IN (SELECT order_id FROM order_headers))
  UNION ALL SELECT 'order_total_mismatches',
         (SELECT count(*) FROM order_headers h LEFT JOIN sums s ON h.order_id = s.order_id
          WHERE abs(h.total_amount - coalesce(s.s, 0)) > 0.01)
)
SELECT check_name, CAST(findings AS BIGINT) AS findings, findings = 0 AS passed FROM checks
