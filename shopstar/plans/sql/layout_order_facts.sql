-- uses: star
SELECT order_fact_id, order_id, product_id, customer_id, date_id, category_id, quantity, unit_price, total_amount, order_status,
       printf('%04d-%02d', date_id // 10000, (date_id // 100) % 100) AS period
FROM order_facts
