SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       count(*) AS num_customers, list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
