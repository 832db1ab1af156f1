-- uses: order_checks
, days AS (
  SELECT CAST(unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM checked
), standing AS (
  SELECT calendar_date, order_status, order_amount,
         row_number() OVER (PARTITION BY calendar_date, order_id
           ORDER BY last_modified_date DESC, drop_date DESC NULLS LAST, order_status DESC, order_amount DESC) AS k
  FROM days JOIN checked ON len(reasons) = 0 AND last_modified_date < calendar_date + INTERVAL 1 DAY
)
SELECT calendar_date, order_status, count(*) AS num_orders, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_value
FROM standing WHERE k = 1
GROUP BY calendar_date, order_status
