WITH dated AS (SELECT *, TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d FROM customer_files),
snap AS (SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated)),
t AS (
  SELECT TRY_CAST(nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS customer_id,
         nullif(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '') AS customer_name,
         nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
         nullif(regexp_replace(created_date, '^\s+|\s+$', '', 'g'), '') AS cd,
         nullif(regexp_replace(updated_date, '^\s+|\s+$', '', 'g'), '') AS ud
  FROM snap
), p AS (
  SELECT DISTINCT customer_id, customer_name, email, region,
         CASE WHEN regexp_full_match(cd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(cd, '%Y-%m-%d %H:%M:%S') END AS created,
         CASE WHEN regexp_full_match(ud, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ud, '%Y-%m-%d %H:%M:%S') END AS updated
  FROM t WHERE customer_id IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated DESC NULLS LAST) AS k FROM p) WHERE k = 1
)
SELECT customer_id,
       CASE WHEN strpos(customer_name, '_') > 0 THEN substr(customer_name, 1, strpos(customer_name, '_') - 1) ELSE customer_name END AS first_name,
       CASE WHEN strpos(customer_name, '_') > 0 THEN substr(customer_name, strpos(customer_name, '_') + 1) END AS last_name,
       email, CAST(NULL AS VARCHAR) AS city, region AS state, CAST(NULL AS VARCHAR) AS country,
       CAST(created AS DATE) AS registration_date, updated AS updated_date
FROM best
