-- uses: star
SELECT order_status, count(DISTINCT order_id) AS num_orders, count(*) AS num_items,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_value
FROM order_facts GROUP BY order_status
