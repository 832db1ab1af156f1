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
), versions AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) AS end_date FROM starts
), o_t AS (
  SELECT TRY_CAST(nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS oid,
         TRY_CAST(nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS cid,
         TRY_CAST(nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS pid,
         nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS od,
         TRY_CAST(nullif(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS INTEGER) AS q,
         TRY_CAST(round(TRY_CAST(nullif(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS up,
         TRY_CAST(round(TRY_CAST(nullif(regexp_replace(order_amount, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS amt,
         lower(nullif(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), '')) AS st,
         nullif(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '') AS lmd,
         TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dd
  FROM order_files
), o_p AS (
  SELECT oid, cid, pid, q, up, amt, st, dd,
         CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(od, '%Y-%m-%d %H:%M:%S') END AS odt,
         CASE WHEN regexp_full_match(lmd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lmd, '%Y-%m-%d %H:%M:%S') END AS lmt
  FROM o_t
), o_valid AS (
  SELECT * FROM o_p
  WHERE oid IS NOT NULL AND cid IS NOT NULL AND pid IS NOT NULL AND odt IS NOT NULL AND lmt IS NOT NULL
    AND q > 0 AND up > 0 AND amt >= 0 AND st IN ('pending', 'completed', 'shipped', 'cancelled')
), o_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY lmt DESC, dd DESC, cid DESC, pid DESC, odt DESC, q DESC,
                                 up DESC, amt DESC, st DESC) AS k
    FROM o_valid) WHERE k = 1
)
SELECT o.oid AS order_id, o.pid AS product_id, CAST(o.odt AS DATE) AS order_date, o.up AS paid_price, v.list_price,
       CAST(o.up - v.list_price AS DECIMAL(12,2)) AS price_gap
FROM o_latest o LEFT JOIN versions v
  ON o.pid = v.product_id AND v.effective_date <= CAST(o.odt AS DATE)
 AND (v.end_date IS NULL OR CAST(o.odt AS DATE) < v.end_date)
