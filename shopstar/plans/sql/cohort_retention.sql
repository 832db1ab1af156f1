-- uses: star
, months AS (
  SELECT DISTINCT f.customer_id, (f.date_id // 10000) * 12 + (f.date_id // 100) % 100 - 1 AS month_no
  FROM order_facts f WHERE f.customer_id IN (SELECT customer_id FROM customer_dim)
), firsts AS (
  SELECT customer_id, min(month_no) AS first_no FROM months GROUP BY customer_id
), sizes AS (
  SELECT first_no, count(*) AS cohort_size FROM firsts GROUP BY first_no
), active AS (
  SELECT f.first_no, m.month_no - f.first_no AS months_since_first, count(*) AS active_customers
  FROM months m JOIN firsts f ON m.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT printf('%04d-%02d', a.first_no // 12, a.first_no % 12 + 1) AS cohort, CAST(a.months_since_first AS INTEGER) AS months_since_first,
       s.cohort_size, a.active_customers,
       CAST(CAST((CAST(a.active_customers AS HUGEINT) * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) / 10000 AS DECIMAL(5,4)) AS retention_rate
FROM active a JOIN sizes s ON a.first_no = s.first_no
ORDER BY cohort DESC, months_since_first
