SELECT 'products' AS table_name, product_id AS row_id, 'unit_price > 0' AS rule FROM products WHERE unit_price <= 0
UNION ALL SELECT 'order_items', order_item_id, 'quantity > 0' FROM order_items WHERE quantity <= 0
UNION ALL SELECT 'order_items', order_item_id, 'unit_price > 0' FROM order_items WHERE unit_price <= 0
UNION ALL SELECT 'order_items', order_item_id, 'item_total > 0' FROM order_items WHERE item_total <= 0
UNION ALL SELECT 'order_headers', order_id, 'total_amount >= 0' FROM order_headers WHERE total_amount < 0
