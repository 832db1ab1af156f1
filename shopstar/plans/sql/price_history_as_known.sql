-- uses: product_parse
, changes AS (
  SELECT product_id, CAST(updated_at AS DATE) AS day, updated_at, drop_date, unit_price FROM parsed
  WHERE product_id IS NOT NULL AND updated_at IS NOT NULL AND unit_price > 0
), dates AS (
  SELECT d, row_number() OVER (ORDER BY d) AS k, lead(d) OVER (ORDER BY d) AS next_d
  FROM (SELECT DISTINCT drop_date AS d FROM parsed WHERE drop_date IS NOT NULL)
), daily AS (
  SELECT * FROM changes JOIN dates ON drop_date <= d
  QUALIFY row_number() OVER (PARTITION BY d, product_id, day ORDER BY updated_at DESC, drop_date DESC, unit_price DESC) = 1
), starts AS (
  SELECT * FROM daily
  QUALIFY lag(unit_price) OVER (PARTITION BY d, product_id ORDER BY day) IS DISTINCT FROM unit_price
), versions AS (
  SELECT d, k, next_d, product_id, unit_price, day, lead(day) OVER (PARTITION BY d, product_id ORDER BY day) AS end_date FROM starts
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY product_id, unit_price, day, end_date ORDER BY k) AS run FROM versions
)
SELECT product_id, unit_price AS list_price, day AS effective_date, end_date, min(d) AS known_from, arg_max_null(next_d, k) AS known_until
FROM runs GROUP BY product_id, unit_price, day, end_date, run
