WITH dated AS (SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d FROM customer_files)
SELECT customer_id, customer_name, email, region, status, customer_lifetime_value, created_date, updated_date, file_name
FROM dated WHERE d = (SELECT max(d) FROM dated)
