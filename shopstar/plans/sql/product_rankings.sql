-- uses: star
, rev AS (
  SELECT product_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue FROM order_facts GROUP BY product_id
)
SELECT r.product_id, d.product_name, d.category_name, r.total_revenue,
       row_number() OVER (ORDER BY r.total_revenue DESC, r.product_id) AS row_rank,
       rank() OVER (ORDER BY r.total_revenue DESC) AS standard_rank,
       dense_rank() OVER (ORDER BY r.total_revenue DESC) AS dense_rank
FROM rev r JOIN product_dim d ON r.product_id = d.product_id
ORDER BY r.total_revenue DESC, row_rank
