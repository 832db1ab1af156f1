WITH starts AS (
  SELECT execution_id, arg_min_null(source_id, event_time) AS source_id
  FROM run_events WHERE lower(trim(event_type)) = 'start' GROUP BY execution_id
), ends AS (
  SELECT * FROM (
    SELECT execution_id, upper(trim(status)) AS status, rows_processed, rows_failed,
           row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC) AS k
    FROM run_events WHERE lower(trim(event_type)) = 'end') WHERE k = 1
), log AS (
  SELECT s.source_id, coalesce(e.status, 'STARTED') AS status,
         CASE WHEN e.execution_id IS NULL THEN 0 ELSE e.rows_processed END AS rows_processed,
         CASE WHEN e.execution_id IS NULL THEN 0 ELSE e.rows_failed END AS rows_failed
  FROM starts s LEFT JOIN ends e ON s.execution_id = e.execution_id
)
SELECT source_id, status, count(*) AS num_runs, CAST(coalesce(sum(rows_processed), 0) AS BIGINT) AS rows_processed,
       CAST(coalesce(sum(rows_failed), 0) AS BIGINT) AS rows_failed
FROM log GROUP BY source_id, status
