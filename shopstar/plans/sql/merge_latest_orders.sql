-- uses: order_checks
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_modified_date DESC, drop_date DESC,
    customer_id DESC, product_id DESC, order_date DESC, quantity DESC, unit_price DESC, order_amount DESC, order_status DESC) AS k
  FROM checked WHERE len(reasons) = 0
)
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_amount, order_status,
       last_modified_date, file_name
FROM ranked WHERE k = 1
