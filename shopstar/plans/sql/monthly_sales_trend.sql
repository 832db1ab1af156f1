-- uses: star
, agg AS (
  SELECT d.year, d.month, d.month_name, d.year_month, sum(f.quantity) AS units,
         count(DISTINCT f.order_id) AS orders, sum(f.total_amount) AS revenue, count(*) AS lines
  FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id
  GROUP BY d.year, d.month, d.month_name, d.year_month
)
SELECT year, month_name, year_month, CAST(units AS BIGINT) AS num_items, orders AS num_orders,
       CAST(revenue AS DECIMAL(18,2)) AS monthly_revenue,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_item_price
FROM agg ORDER BY year, month
