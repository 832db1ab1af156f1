-- uses: order_checks
, steps AS (
  SELECT order_id, lag(order_status) OVER (PARTITION BY order_id ORDER BY last_modified_date, drop_date, order_status) AS from_status,
         order_status AS to_status
  FROM checked WHERE len(reasons) = 0
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM steps WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
