WITH t AS (
  SELECT file_name, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
         regexp_replace(last_modified_date, '^\s+|\s+$', '', 'g') AS lmd
  FROM order_files
), l AS (
  SELECT file_name, drop_date,
         date_diff('day', CAST(CASE WHEN regexp_full_match(lmd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                    THEN try_strptime(lmd, '%Y-%m-%d %H:%M:%S') END AS DATE), drop_date) AS lag_days
  FROM t
)
SELECT file_name, min(drop_date) AS drop_date, count(*) AS rows, count(lag_days) AS dated_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag_days > 1) AS rows_over_one_day
FROM l GROUP BY file_name
