-- uses: star
, agg AS (
  SELECT c.country, count(DISTINCT f.customer_id) AS buyers, count(DISTINCT f.order_id) AS orders,
         sum(f.quantity) AS units, sum(f.total_amount) AS revenue, count(*) AS lines
  FROM order_facts f JOIN customer_dim c ON f.customer_id = c.customer_id
  GROUP BY c.country
)
SELECT country, buyers AS num_customers, orders AS num_orders, CAST(units AS BIGINT) AS num_items,
       CAST(revenue AS DECIMAL(18,2)) AS country_revenue,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_order_value
FROM agg ORDER BY country_revenue DESC, country
