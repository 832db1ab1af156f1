-- uses: order_checks
, per_file AS (
  SELECT file_name, count(*) AS total_records, count(*) FILTER (WHERE len(reasons) = 0) AS valid_records,
         count(*) FILTER (WHERE len(reasons) > 0) AS invalid_records
  FROM checked GROUP BY file_name
), reasons AS (
  SELECT file_name, string_agg(reason, ', ' ORDER BY reason) AS quarantine_reason
  FROM (SELECT DISTINCT file_name, unnest(reasons) AS reason FROM checked) GROUP BY file_name
)
SELECT c.source_id, c.table_name, f.file_name, f.total_records, f.valid_records, f.invalid_records,
       r.quarantine_reason, CAST(NULL AS TIMESTAMP) AS execution_date
FROM per_file f LEFT JOIN reasons r ON f.file_name = r.file_name
CROSS JOIN (SELECT source_id, table_name FROM source_config WHERE source_id = 1) c
