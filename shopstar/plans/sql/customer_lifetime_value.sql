-- uses: star
, agg AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(total_amount) AS revenue,
         min(date_id) AS first_id, max(date_id) AS last_id
  FROM order_facts GROUP BY customer_id
)
SELECT a.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country,
       a.orders AS num_orders, a.lines AS num_items_purchased, CAST(a.revenue AS DECIMAL(18,2)) AS lifetime_value,
       CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + lines) // (2 * lines)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_order_value,
       make_date(first_id // 10000, (first_id // 100) % 100, first_id % 100) AS first_purchase_date,
       make_date(last_id // 10000, (last_id // 100) % 100, last_id % 100) AS most_recent_purchase
FROM agg a JOIN customer_dim c ON a.customer_id = c.customer_id
ORDER BY a.revenue DESC, a.customer_id LIMIT 10
