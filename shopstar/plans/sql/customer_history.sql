-- Versions of every customer's region and email, from the full snapshots.
WITH contacts AS (
  SELECT DISTINCT TRY_CAST(nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS BIGINT) AS customer_id,
         nullif(regexp_replace(region, '^\s+|\s+$', '', 'g'), '') AS region,
         nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
         TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
         CASE WHEN regexp_full_match(regexp_replace(updated_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(regexp_replace(updated_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS updated
  FROM customer_files
), snaps AS (
  SELECT drop_date, row_number() OVER (ORDER BY drop_date) AS snap, lead(drop_date) OVER (ORDER BY drop_date) AS next_drop
  FROM (SELECT DISTINCT drop_date FROM contacts WHERE drop_date IS NOT NULL)
), rows AS (
  SELECT * FROM (
    SELECT t.*, s.snap, s.next_drop,
           row_number() OVER (PARTITION BY t.customer_id, t.drop_date ORDER BY t.updated DESC NULLS LAST, t.region DESC NULLS LAST, t.email DESC NULLS LAST) AS k
    FROM contacts t JOIN snaps s ON t.drop_date = s.drop_date WHERE t.customer_id IS NOT NULL) WHERE k = 1
), flagged AS (
  SELECT *, CASE WHEN lag(snap) OVER w IS NULL OR lag(snap) OVER w <> snap - 1
                   OR lower(region) IS DISTINCT FROM lag(lower(region)) OVER w
                   OR lower(email) IS DISTINCT FROM lag(lower(email)) OVER w THEN 1 ELSE 0 END AS is_new
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY snap)
), versioned AS (
  SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY snap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM flagged
)
, history AS (
SELECT customer_id, arg_min_null(region, snap) AS region, arg_min_null(email, snap) AS email, min(drop_date) AS effective_date,
       arg_max_null(next_drop, snap) AS end_date, arg_max_null(next_drop, snap) IS NULL AS is_current
FROM versioned GROUP BY customer_id, v
)
