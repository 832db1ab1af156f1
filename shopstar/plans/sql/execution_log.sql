WITH starts AS (
  SELECT execution_id, arg_min_null(pipeline_run_id, event_time) AS pipeline_run_id, arg_min_null(pipeline_name, event_time) AS pipeline_name,
         arg_min_null(activity_name, event_time) AS activity_name, arg_min_null(source_id, event_time) AS source_id, min(event_time) AS execution_date
  FROM run_events WHERE lower(trim(event_type)) = 'start' GROUP BY execution_id
), ends AS (
  SELECT * FROM (
    SELECT execution_id, upper(trim(status)) AS status, event_time, rows_processed, rows_failed, error_message,
           row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC) AS k
    FROM run_events WHERE lower(trim(event_type)) = 'end') WHERE k = 1
)
SELECT s.execution_id, s.pipeline_run_id, s.pipeline_name, s.activity_name, s.source_id,
       CASE WHEN e.execution_id IS NULL THEN 'STARTED' ELSE e.status END AS status,
       s.execution_date, e.event_time AS completion_date,
       CASE WHEN e.execution_id IS NULL THEN 0 ELSE e.rows_processed END AS rows_processed,
       CASE WHEN e.execution_id IS NULL THEN 0 ELSE e.rows_failed END AS rows_failed,
       e.error_message
FROM starts s LEFT JOIN ends e ON s.execution_id = e.execution_id
