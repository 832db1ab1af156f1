SELECT 'products' AS table_name, 'category_id' AS column_name, p.product_id AS row_id, p.category_id AS missing_value
FROM products p WHERE p.category_id IS NOT NULL AND p.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'categories', 'parent_category_id', c.category_id, c.parent_category_id
FROM categories c WHERE c.parent_category_id IS NOT NULL AND c.parent_category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'order_headers', 'customer_id', h.order_id, h.customer_id
FROM order_headers h WHERE h.customer_id IS NOT NULL AND h.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'order_id', i.order_item_id, i.order_id
FROM order_items i WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'product_id', i.order_item_id, i.product_id
FROM order_items i WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
