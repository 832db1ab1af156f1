-- Parsed product drop rows, shared by the product merge, key and history queries.
WITH t AS (
  SELECT nullif(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS pid,
         nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS product_name,
         nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS category,
         nullif(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS up,
         nullif(regexp_replace(stock_quantity, '^\s+|\s+$', '', 'g'), '') AS sq,
         nullif(regexp_replace(created_date, '^\s+|\s+$', '', 'g'), '') AS cd,
         nullif(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '') AS ua,
         updated_at AS given, file_name
  FROM product_files
), parsed AS (
  SELECT TRY_CAST(pid AS BIGINT) AS product_id, product_name, category,
         TRY_CAST(round(TRY_CAST(up AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(sq AS INTEGER) AS stock_quantity,
         CASE WHEN regexp_full_match(cd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(cd, '%Y-%m-%d %H:%M:%S') END AS created_date,
         CASE WHEN regexp_full_match(ua, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ua, '%Y-%m-%d %H:%M:%S') END AS updated_at,
         file_name, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date
  FROM t
), keys AS (
  SELECT row_number() OVER (ORDER BY name) AS category_key, name AS category_name
  FROM (SELECT DISTINCT lower(category) AS name FROM parsed WHERE category IS NOT NULL)
), merged AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, drop_date DESC, product_name DESC NULLS LAST,
                                            category DESC NULLS LAST, unit_price DESC NULLS LAST, stock_quantity DESC NULLS LAST,
                                            created_date DESC NULLS LAST) AS k
    FROM parsed WHERE product_id IS NOT NULL AND updated_at IS NOT NULL) WHERE k = 1
)
