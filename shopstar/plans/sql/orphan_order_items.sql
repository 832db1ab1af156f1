SELECT i.order_item_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
            THEN 'ORPHANED - Order does not exist'
            ELSE 'ORPHANED - Product does not exist' END AS issue
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
