WITH marks AS (SELECT *, strptime(current_watermark_value, '%Y-%m-%d %H:%M:%S') AS cur FROM watermarks),
order_ts AS (
  SELECT max(try_strptime(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS m
  FROM order_files
  WHERE regexp_full_match(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), product_ts AS (
  SELECT max(try_strptime(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS m
  FROM product_files
  WHERE regexp_full_match(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), batch AS (
  SELECT 1 AS source_id, m FROM order_ts UNION ALL SELECT 3, m FROM product_ts
), eligible AS (
  SELECT b.source_id, b.m FROM batch b JOIN source_config c ON b.source_id = c.source_id
  WHERE c.is_active AND upper(c.load_type) = 'INCREMENTAL'
)
SELECT w.source_id, w.watermark_column,
       CASE WHEN e.m > w.cur THEN w.current_watermark_value ELSE w.last_watermark_value END AS last_watermark_value,
       CASE WHEN e.m > w.cur THEN strftime(e.m, '%Y-%m-%d %H:%M:%S') ELSE w.current_watermark_value END AS current_watermark_value,
       CASE WHEN e.m > w.cur THEN TIMESTAMP '2025-01-01 00:00:00' ELSE w.load_date END AS load_date
FROM marks w LEFT JOIN eligible e ON w.source_id = e.source_id
