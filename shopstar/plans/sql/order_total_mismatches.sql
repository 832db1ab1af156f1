WITH sums AS (SELECT order_id, sum(item_total) AS items_total FROM order_items GROUP BY order_id)
SELECT h.order_id, h.total_amount AS order_total,
       CAST(coalesce(s.items_total, 0) AS DECIMAL(18,2)) AS items_total,
       CAST(h.total_amount - coalesce(s.items_total, 0) AS DECIMAL(18,2)) AS discrepancy
FROM order_headers h LEFT JOIN sums s ON h.order_id = s.order_id
WHERE abs(h.total_amount - coalesce(s.items_total, 0)) > 0.01
