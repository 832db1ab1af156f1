WITH t AS (
  SELECT TRY_CAST(nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS customer_id,
         coalesce(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '') AS name,
         coalesce(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         regexp_replace(created_date, '^\s+|\s+$', '', 'g') AS created,
         regexp_replace(updated_date, '^\s+|\s+$', '', 'g') AS updated, updated_date, file_name
  FROM customer_files
), r AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(created, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(created, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_created_date' END,
      CASE WHEN strpos(name, '_') <= 1 OR strpos(name, '_') = length(name) THEN 'bad_customer_name' END,
      CASE WHEN NOT coalesce(regexp_full_match(updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(updated, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_updated_date' END,
      CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
      CASE WHEN email = '' THEN 'missing_email' END], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT customer_id, file_name, updated_date, len(reasons) = 0 AS is_valid, reasons FROM r
