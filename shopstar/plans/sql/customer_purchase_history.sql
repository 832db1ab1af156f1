-- uses: star
, top AS (
  SELECT customer_id FROM order_facts GROUP BY customer_id ORDER BY sum(total_amount) DESC, customer_id LIMIT 5
), lines AS (
  SELECT f.customer_id, f.order_fact_id, f.order_id, f.total_amount,
         make_date(f.date_id // 10000, (f.date_id // 100) % 100, f.date_id % 100) AS calendar_date
  FROM order_facts f WHERE f.customer_id IN (SELECT customer_id FROM top)
), w AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY calendar_date, order_fact_id) AS INTEGER) AS order_sequence,
    lag(calendar_date) OVER (PARTITION BY customer_id ORDER BY calendar_date, order_fact_id) AS prev_order_date,
    sum(total_amount) OVER (PARTITION BY customer_id ORDER BY calendar_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    rank() OVER (PARTITION BY customer_id ORDER BY total_amount) - 1 AS below,
    count(*) OVER (PARTITION BY customer_id) AS n
  FROM lines
)
SELECT w.customer_id, c.first_name || ' ' || c.last_name AS customer_name, calendar_date, prev_order_date,
       order_id, total_amount, order_sequence,
       CAST(date_diff('day', prev_order_date, calendar_date) AS INTEGER) AS days_since_prev_order,
       CAST(cum AS DECIMAL(18,2)) AS cumulative_spending,
       CASE WHEN n <= 1 THEN CAST(0 AS DECIMAL(5,1))
            ELSE CAST(CAST((CAST(below AS HUGEINT) * 2000 + (n - 1)) // (2 * (n - 1)) AS DECIMAL(38,0)) / 10 AS DECIMAL(5,1)) END
         AS order_value_percentile
FROM w JOIN customer_dim c ON w.customer_id = c.customer_id
WHERE order_sequence <= 3
ORDER BY w.customer_id, order_sequence
