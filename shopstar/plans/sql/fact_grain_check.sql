-- uses: star
SELECT order_id, product_id, count(*) AS line_count
FROM order_facts GROUP BY order_id, product_id HAVING count(*) > 1
