-- uses: star
SELECT order_fact_id, order_id, product_id, customer_id, date_id, quantity, unit_price, total_amount
FROM order_facts ORDER BY order_fact_id LIMIT 10
