-- uses: star
, sold AS (
  SELECT CAST(f.date_id // 10000 AS INTEGER) AS year, format('{:04d}-{:02d}', f.date_id // 10000, f.date_id // 100 % 100) AS year_month,
         f.category_id, c.country, f.order_status, f.order_id, f.customer_id, f.quantity, f.total_amount
  FROM order_facts f JOIN customer_dim c ON f.customer_id = c.customer_id
)
SELECT year, year_month, category_id, country, order_status, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
       count(DISTINCT customer_id) AS num_customers, sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(18,2) AS revenue
FROM sold
GROUP BY GROUPING SETS ((), (year), (year, year_month)), CUBE (category_id, country, order_status)
HAVING count(*) > 0
