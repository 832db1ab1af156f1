-- uses: star
, agg AS (
  SELECT d.category_id, d.category_name, count(DISTINCT f.product_id) AS num_products, count(*) AS lines,
         sum(f.quantity) AS units, sum(f.total_amount) AS revenue
  FROM order_facts f JOIN product_dim d ON f.product_id = d.product_id
  GROUP BY d.category_id, d.category_name
)
SELECT category_id, category_name, num_products, lines AS num_items_sold, CAST(units AS BIGINT) AS total_units,
       CAST(revenue AS DECIMAL(18,2)) AS category_revenue,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_item_value
FROM agg ORDER BY category_revenue DESC, category_id
