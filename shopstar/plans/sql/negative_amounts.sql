SELECT order_id, total_amount FROM order_headers WHERE total_amount < 0
UNION ALL
SELECT i.order_id, CAST(i.item_total AS DECIMAL(12,2))
FROM order_items i
WHERE i.item_total < 0 AND i.order_id IN (SELECT order_id FROM order_headers)
