-- uses: order_checks
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_modified_date DESC, drop_date DESC,
    customer_id DESC, product_id DESC, order_date DESC, quantity DESC, unit_price DESC, order_amount DESC, order_status DESC) AS k
  FROM checked WHERE len(reasons) = 0
)
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, order_amount AS total_amount,
       lower(trim(order_status)) AS order_status, last_modified_date, order_id AS order_item_id, product_id,
       quantity, unit_price, order_amount AS item_total
FROM ranked WHERE k = 1
