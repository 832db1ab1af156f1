WITH t AS (
  SELECT nullif(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '') AS oid,
         nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS cid,
         nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS pid,
         nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS od,
         nullif(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS q,
         nullif(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS up,
         nullif(regexp_replace(order_amount, '^\s+|\s+$', '', 'g'), '') AS amt,
         nullif(regexp_replace(order_status, '^\s+|\s+$', '', 'g'), '') AS st,
         nullif(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '') AS lmd,
         file_name
  FROM order_files
), p AS (
  SELECT *,
    TRY_CAST(oid AS BIGINT) AS p_oid, TRY_CAST(cid AS BIGINT) AS p_cid, TRY_CAST(pid AS BIGINT) AS p_pid,
    CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(od, '%Y-%m-%d %H:%M:%S') END AS p_od,
    TRY_CAST(q AS INTEGER) AS p_q,
    TRY_CAST(round(TRY_CAST(up AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS p_up,
    TRY_CAST(round(TRY_CAST(amt AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS p_amt,
    CASE WHEN regexp_full_match(lmd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lmd, '%Y-%m-%d %H:%M:%S') END AS p_lmd
  FROM t
)
SELECT p_oid AS order_id, p_cid AS customer_id, p_pid AS product_id, p_od AS order_date, p_q AS quantity,
       p_up AS unit_price, p_amt AS order_amount, lower(st) AS order_status, p_lmd AS last_modified_date,
       file_name, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
       (oid IS NOT NULL AND p_oid IS NULL) OR (cid IS NOT NULL AND p_cid IS NULL) OR (pid IS NOT NULL AND p_pid IS NULL)
       OR (od IS NOT NULL AND p_od IS NULL) OR (q IS NOT NULL AND p_q IS NULL) OR (up IS NOT NULL AND p_up IS NULL)
       OR (amt IS NOT NULL AND p_amt IS NULL) OR (lmd IS NOT NULL AND p_lmd IS NULL) AS parse_error
FROM p
