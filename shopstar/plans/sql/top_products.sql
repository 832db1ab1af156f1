-- uses: star
, agg AS (
  SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(total_amount) AS revenue,
         sum(unit_price) AS price_sum
  FROM order_facts GROUP BY product_id
)
SELECT a.product_id, d.product_name, d.category_name, a.lines AS num_orders,
       CAST(a.units AS BIGINT) AS total_units_sold, CAST(a.revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST(sign(price_sum) * ((CAST(abs(price_sum) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_order_value
FROM agg a JOIN product_dim d ON a.product_id = d.product_id
ORDER BY a.revenue DESC, a.product_id LIMIT 10
