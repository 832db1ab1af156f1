SELECT i.order_item_id, c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       h.order_id, h.order_date, h.total_amount, h.order_status, p.product_name,
       i.quantity, i.unit_price, i.item_total, cat.category_name
FROM order_headers h
JOIN customers c ON h.customer_id = c.customer_id
JOIN order_items i ON i.order_id = h.order_id
JOIN products p ON i.product_id = p.product_id
JOIN categories cat ON p.category_id = cat.category_id
WHERE h.order_id = 1
ORDER BY i.order_item_id
