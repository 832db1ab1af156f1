-- uses: star
SELECT order_fact_id, order_id, product_id, customer_id, date_id, category_id, quantity, unit_price, total_amount, order_status
FROM order_facts
