SELECT customer_id, first_name, last_name, email,
       coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
       coalesce(country, 'Unknown') AS country, registration_date,
       true AS is_active, DATE '2025-01-01' AS effective_date, CAST(NULL AS DATE) AS end_date
FROM customers
