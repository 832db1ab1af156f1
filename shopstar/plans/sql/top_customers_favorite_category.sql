-- uses: star
, per_customer AS (
  SELECT customer_id, sum(total_amount) AS revenue, count(DISTINCT order_id) AS orders
  FROM order_facts GROUP BY customer_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS customer_rank
  FROM per_customer
), by_category AS (
  SELECT f.customer_id, d.category_id, d.category_name, count(*) AS lines, sum(f.total_amount) AS spend
  FROM order_facts f JOIN product_dim d ON f.product_id = d.product_id
  GROUP BY f.customer_id, d.category_id, d.category_name
), favourite AS (
  SELECT customer_id, category_name, spend,
         row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, category_id) AS k
  FROM by_category
)
SELECT r.customer_rank, r.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country,
       CAST(r.revenue AS DECIMAL(18,2)) AS lifetime_value, r.orders AS num_orders,
       fv.category_name AS favorite_category, CAST(fv.spend AS DECIMAL(18,2)) AS spending_in_category
FROM ranked r JOIN customer_dim c ON r.customer_id = c.customer_id
LEFT JOIN favourite fv ON fv.customer_id = r.customer_id AND fv.k = 1
WHERE r.customer_rank <= 10
ORDER BY r.customer_rank
