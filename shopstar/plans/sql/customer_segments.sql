-- uses: star
, clv AS (
  SELECT f.customer_id, sum(f.total_amount) AS clv
  FROM order_facts f WHERE f.customer_id IN (SELECT customer_id FROM customer_dim)
  GROUP BY f.customer_id
), banded AS (
  SELECT CASE WHEN clv >= 10000 THEN 'VIP (10k+)' WHEN clv >= 5000 THEN 'Premium (5k-10k)'
              WHEN clv >= 1000 THEN 'Regular (1k-5k)' ELSE 'Occasional (<1k)' END AS customer_segment, clv
  FROM clv
), agg AS (
  SELECT customer_segment, count(*) AS n, sum(clv) AS total, min(clv) AS lo, max(clv) AS hi
  FROM banded GROUP BY customer_segment
)
SELECT customer_segment, n AS num_customers,
       CAST(CAST(sign(total) * ((CAST(abs(total) * 100 AS HUGEINT) * 2 + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_clv,
       CAST(lo AS DECIMAL(18,2)) AS min_clv, CAST(hi AS DECIMAL(18,2)) AS max_clv
FROM agg ORDER BY avg_clv DESC
