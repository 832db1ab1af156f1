-- uses: star
, accounts AS (
  SELECT customer_id, registration_date, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM customers
), persons AS (
  SELECT *, first_value(customer_id) OVER w AS survivor_id, first_value(registration_date) OVER w AS registered FROM accounts
  WINDOW w AS (PARTITION BY email_key, CASE WHEN email_key = '' THEN customer_id END ORDER BY registration_date, customer_id)
)
SELECT survivor_id AS customer_id, email_key, registered AS registration_date, count(DISTINCT p.customer_id) AS num_accounts,
       count(DISTINCT order_id) AS num_orders, coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS lifetime_value
FROM persons p LEFT JOIN order_facts f ON f.customer_id = p.customer_id
GROUP BY ALL
