-- uses: product_parse
SELECT CAST(category_key AS BIGINT) AS category_key, category_name FROM keys
