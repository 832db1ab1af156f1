WITH h AS (
  SELECT count(*) AS orders, sum(total_amount) AS revenue, count(total_amount) AS n,
         max(total_amount) AS hi, min(total_amount) AS lo, count(DISTINCT customer_id) AS customers
  FROM order_headers
), i AS (SELECT count(*) AS lines FROM order_items)
SELECT 'Total Orders' AS metric, CAST(orders AS VARCHAR) AS value FROM h
UNION ALL SELECT 'Total Items Ordered', CAST(lines AS VARCHAR) FROM i
UNION ALL SELECT 'Total Revenue', CAST(CAST(revenue AS DECIMAL(38,2)) AS VARCHAR) FROM h
UNION ALL SELECT 'Average Order Value',
  CAST(CAST(CAST(sign(revenue) * ((CAST(abs(revenue) * 100 AS HUGEINT) * 2 + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR) FROM h
UNION ALL SELECT 'Highest Order Amount', CAST(CAST(hi AS DECIMAL(38,2)) AS VARCHAR) FROM h
UNION ALL SELECT 'Lowest Order Amount', CAST(CAST(lo AS DECIMAL(38,2)) AS VARCHAR) FROM h
UNION ALL SELECT 'Number of Customers', CAST(customers AS VARCHAR) FROM h
