WITH w AS (SELECT strptime(current_watermark_value, '%Y-%m-%d %H:%M:%S') AS mark FROM watermarks WHERE source_id = 3),
t AS (SELECT *, regexp_replace(updated_at, '^\s+|\s+$', '', 'g') AS ts FROM product_files)
SELECT product_id, product_name, category, unit_price, stock_quantity, created_date, updated_at, file_name
FROM t, w
WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') > w.mark
