-- uses: star, order_checks
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_modified_date DESC, drop_date DESC,
    customer_id DESC, product_id DESC, order_date DESC, quantity DESC, unit_price DESC, order_amount DESC, order_status DESC) AS k
  FROM checked WHERE len(reasons) = 0
)
SELECT 'order_entry' AS sales_channel, order_fact_id AS line_id, order_id, customer_id, product_id, category_id, date_id,
       quantity, unit_price, total_amount, order_status FROM order_facts
UNION ALL
SELECT 'web_drop', order_id, order_id, w.customer_id, product_id, p.category_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER),
       quantity, w.unit_price, order_amount, w.order_status
FROM ranked w JOIN products p USING (product_id)
WHERE k = 1 AND w.customer_id IN (SELECT customer_id FROM customers) AND p.category_id IN (SELECT category_id FROM categories)
