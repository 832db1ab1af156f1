-- Parsed and checked order drop rows, shared by the quarantine, quality log and merge queries.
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
         last_modified_date AS raw_lmd, file_name
  FROM order_files
), p AS (
  SELECT TRY_CAST(oid AS BIGINT) AS order_id, TRY_CAST(cid AS BIGINT) AS customer_id, TRY_CAST(pid AS BIGINT) AS product_id,
    CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(od, '%Y-%m-%d %H:%M:%S') END AS order_date,
    TRY_CAST(q AS INTEGER) AS quantity,
    TRY_CAST(round(TRY_CAST(up AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
    TRY_CAST(round(TRY_CAST(amt AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS order_amount,
    lower(st) AS order_status,
    CASE WHEN regexp_full_match(lmd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lmd, '%Y-%m-%d %H:%M:%S') END AS last_modified_date,
    raw_lmd, file_name, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date
  FROM t
), checked AS (
  SELECT *, list_filter([
      CASE WHEN order_amount IS NULL OR order_amount < 0 THEN 'bad_amount' END,
      CASE WHEN last_modified_date IS NULL THEN 'bad_modified_date' END,
      CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN order_status IS NULL OR order_status NOT IN ('pending', 'completed', 'shipped', 'cancelled') THEN 'bad_status' END,
      CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_unit_price' END,
      CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
      CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
      CASE WHEN product_id IS NULL THEN 'missing_product_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
