-- uses: star
SELECT d.month_name, d.year, CAST(sum(f.quantity) AS BIGINT) AS items_ordered,
       CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS revenue
FROM order_facts f JOIN date_dim d ON f.date_id = d.date_id
GROUP BY d.month, d.month_name, d.year
ORDER BY d.month, d.year
