-- uses: order_checks, customer_history
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_modified_date DESC, drop_date DESC,
    customer_id DESC, product_id DESC, order_date DESC, quantity DESC, unit_price DESC, order_amount DESC, order_status DESC) AS k
  FROM checked WHERE len(reasons) = 0
)
, orders AS (
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, order_amount AS total_amount,
       lower(trim(order_status)) AS order_status, last_modified_date, order_id AS order_item_id, product_id,
       quantity, unit_price, order_amount AS item_total
FROM ranked WHERE k = 1
)
SELECT strftime(order_date, '%Y-%m') AS year_month, coalesce(lower(t.region), 'unknown') AS region_then, coalesce(lower(n.region), 'unknown') AS region_now,
       count(*) AS num_orders, sum(total_amount)::DECIMAL(18,2) AS revenue
FROM orders o
LEFT JOIN history t ON t.customer_id = o.customer_id AND t.effective_date <= o.order_date AND (t.end_date > o.order_date OR t.end_date IS NULL)
LEFT JOIN history n ON n.customer_id = o.customer_id AND n.is_current
GROUP BY ALL
