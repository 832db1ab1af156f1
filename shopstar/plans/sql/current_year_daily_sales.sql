-- uses: star
, daily AS (
  SELECT d.calendar_date, d.day_name, count(*) AS num_items, count(DISTINCT f.order_id) AS num_orders,
         CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS daily_revenue
  FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id
  WHERE d.year = 2024
  GROUP BY d.calendar_date, d.day_name
)
SELECT calendar_date, day_name, num_items, num_orders, daily_revenue,
       CAST(sum(daily_revenue) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS revenue_7day_moving_avg
FROM daily ORDER BY calendar_date DESC
