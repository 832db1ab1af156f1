-- Order drop rows beside the bookmark a once-per-day load has in force for their drop day.
WITH w0 AS (SELECT strptime(current_watermark_value, '%Y-%m-%d %H:%M:%S') AS mark FROM watermarks WHERE source_id = 1),
rows AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
         CASE WHEN regexp_full_match(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM order_files
), days AS (
  SELECT d1.day, greatest((SELECT mark FROM w0), coalesce(max(r.ts), (SELECT mark FROM w0))) AS bookmark
  FROM (SELECT DISTINCT day FROM rows) d1 LEFT JOIN rows r ON r.day < d1.day
  GROUP BY d1.day
), marked AS (
  SELECT r.*, d.bookmark, (SELECT mark FROM w0) AS initial FROM rows r JOIN days d ON r.day = d.day
)
