-- uses: order_bookmarks
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_amount, order_status,
       last_modified_date, file_name
FROM marked WHERE ts > bookmark
