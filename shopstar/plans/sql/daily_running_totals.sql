-- uses: star
, daily AS (
  SELECT d.calendar_date, d.day_name, CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS daily_revenue
  FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id
  GROUP BY d.calendar_date, d.day_name
)
SELECT calendar_date, day_name, daily_revenue,
       CAST(sum(daily_revenue) OVER (ORDER BY calendar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative_revenue,
       avg(CAST(daily_revenue AS DOUBLE)) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7day,
       CAST(daily_revenue - lag(daily_revenue) OVER (ORDER BY calendar_date) AS DECIMAL(18,2)) AS day_over_day_change
FROM daily ORDER BY calendar_date DESC
