-- uses: product_parse
SELECT product_id, file_name, given AS updated_at, len(reasons) = 0 AS is_valid, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN TRY_CAST(sq AS INTEGER) IS NULL THEN 'bad_stock_quantity' END,
      CASE WHEN coalesce(TRY_CAST(up AS DECIMAL(38,18)), 0) <= 0 THEN 'bad_unit_price' END,
      CASE WHEN NOT coalesce(regexp_full_match(ua, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(ua, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_updated_at' END,
      CASE WHEN category IS NULL THEN 'missing_category' END,
      CASE WHEN TRY_CAST(pid AS BIGINT) IS NULL THEN 'missing_product_id' END,
      CASE WHEN product_name IS NULL THEN 'missing_product_name' END], lambda x: x IS NOT NULL) AS reasons,
    TRY_CAST(pid AS BIGINT) AS product_id
  FROM t)
