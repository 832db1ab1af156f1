-- uses: star
, fact AS (SELECT CAST(sum(total_amount) AS DECIMAL(18,2)) AS fact_revenue FROM order_facts),
totals AS (
  SELECT 'revenue_by_category' AS report_name,
         (SELECT CAST(sum(f.total_amount) AS DECIMAL(18,2)) FROM order_facts f JOIN product_dim d ON f.product_id = d.product_id) AS total_revenue
  UNION ALL SELECT 'monthly_sales_trend',
         (SELECT CAST(sum(f.total_amount) AS DECIMAL(18,2)) FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id)
  UNION ALL SELECT 'revenue_by_country',
         (SELECT CAST(sum(f.total_amount) AS DECIMAL(18,2)) FROM order_facts f JOIN customer_dim c ON f.customer_id = c.customer_id)
  UNION ALL SELECT 'order_status_summary', (SELECT CAST(sum(total_amount) AS DECIMAL(18,2)) FROM order_facts)
  UNION ALL SELECT 'cohort_revenue',
         (SELECT CAST(sum(f.total_amount) AS DECIMAL(18,2)) FROM order_facts f JOIN customer_dim c ON f.customer_id = c.customer_id
          JOIN date_dim d ON f.date_id = d.date_id)
)
SELECT report_name, total_revenue, fact_revenue, total_revenue IS NOT DISTINCT FROM fact_revenue AS agrees
FROM totals, fact
