-- uses: star
, agg AS (
  SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(total_amount) AS revenue
  FROM order_facts GROUP BY product_id
)
SELECT a.product_id, d.product_name, a.lines AS num_items_ordered, CAST(a.units AS BIGINT) AS total_quantity,
       CAST(a.revenue AS DECIMAL(18,2)) AS total_revenue
FROM agg a JOIN product_dim d ON a.product_id = d.product_id
ORDER BY a.revenue DESC, a.product_id LIMIT 5
