-- uses: star
, v AS (
  SELECT (SELECT count(*) FROM order_items) AS source_lines,
         (SELECT count(*) FROM order_facts) AS fact_lines,
         (SELECT sum(total_amount) FROM order_headers) AS header_revenue,
         (SELECT sum(total_amount) FROM order_facts) AS fact_revenue,
         (SELECT sum(quantity * unit_price) FROM order_facts) AS fact_measure
)
SELECT 'fact_count' AS check_name, CAST(source_lines AS DECIMAL(18,2)) AS source_value,
       CAST(fact_lines AS DECIMAL(18,2)) AS warehouse_value, coalesce(source_lines = fact_lines, false) AS passed FROM v
UNION ALL SELECT 'revenue', CAST(header_revenue AS DECIMAL(18,2)), CAST(fact_revenue AS DECIMAL(18,2)),
       coalesce(abs(header_revenue - fact_revenue) < 0.01, false) FROM v
UNION ALL SELECT 'measures', CAST(fact_measure AS DECIMAL(18,2)), CAST(fact_revenue AS DECIMAL(18,2)),
       coalesce(abs(fact_measure - fact_revenue) < 0.01, false) FROM v
