-- uses: product_parse
SELECT product_id, product_name, category, unit_price, stock_quantity, created_date, updated_at, file_name FROM merged
