WITH w AS (SELECT strptime(current_watermark_value, '%Y-%m-%d %H:%M:%S') AS mark FROM watermarks WHERE source_id = 1),
t AS (SELECT *, regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g') AS lmd FROM order_files)
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_amount, order_status,
       last_modified_date, file_name
FROM t, w
WHERE regexp_full_match(lmd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(lmd, '%Y-%m-%d %H:%M:%S') > w.mark
