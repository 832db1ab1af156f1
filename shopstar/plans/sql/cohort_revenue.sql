-- uses: star
, lines AS (
  SELECT f.customer_id, d.year, d.month, d.year_month, f.total_amount
  FROM order_facts f JOIN customer_dim c ON f.customer_id = c.customer_id
  JOIN date_dim d ON f.date_id = d.date_id
), cohorts AS (
  SELECT customer_id, min(year_month) AS cohort FROM lines GROUP BY customer_id
), agg AS (
  SELECT c.cohort, l.year AS purchase_year, l.month AS purchase_month, count(DISTINCT l.customer_id) AS buyers,
         sum(l.total_amount) AS revenue, count(*) AS lines
  FROM lines l JOIN cohorts c ON l.customer_id = c.customer_id
  GROUP BY c.cohort, l.year, l.month
)
SELECT cohort, purchase_year, purchase_month, buyers AS cohort_size, CAST(revenue AS DECIMAL(18,2)) AS cohort_revenue,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_order_value
FROM agg ORDER BY cohort DESC, purchase_year, purchase_month
