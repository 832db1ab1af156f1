-- uses: star
, monthly AS (
  SELECT d.year, d.month, d.month_name, CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS monthly_revenue,
         count(DISTINCT f.order_id) AS num_orders
  FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id
  GROUP BY d.year, d.month, d.month_name
), prev AS (
  SELECT *, lag(monthly_revenue) OVER (PARTITION BY month ORDER BY year) AS prev_year_revenue FROM monthly
)
SELECT year, month_name, monthly_revenue, num_orders, prev_year_revenue,
       CASE WHEN prev_year_revenue IS NULL OR prev_year_revenue = 0 THEN NULL
            ELSE CAST(CAST(sign((monthly_revenue - prev_year_revenue) * prev_year_revenue)
                 * ((CAST(abs(monthly_revenue - prev_year_revenue) * 100 AS HUGEINT) * 20000 + CAST(abs(prev_year_revenue) * 100 AS HUGEINT))
                    // (2 * CAST(abs(prev_year_revenue) * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END
         AS yoy_growth_percent
FROM prev ORDER BY year DESC, month
