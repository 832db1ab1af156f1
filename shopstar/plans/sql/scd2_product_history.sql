-- uses: product_parse
, daily AS (
  SELECT * FROM (
    SELECT product_id, CAST(updated_at AS DATE) AS day, unit_price,
           row_number() OVER (PARTITION BY product_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC, drop_date DESC, unit_price DESC) AS k
    FROM parsed WHERE product_id IS NOT NULL AND updated_at IS NOT NULL AND unit_price > 0) WHERE k = 1
), starts AS (
  SELECT product_id, unit_price AS list_price, day AS effective_date FROM (
    SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY day) AS prev FROM daily)
  WHERE prev IS NULL OR prev <> unit_price
)
SELECT product_id, list_price, effective_date,
       lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) AS end_date,
       lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) IS NULL AS is_current
FROM starts
