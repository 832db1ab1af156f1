SELECT h.order_id, h.customer_id, 'ORPHANED - Customer does not exist' AS issue
FROM order_headers h LEFT JOIN customers c ON h.customer_id = c.customer_id
WHERE c.customer_id IS NULL
