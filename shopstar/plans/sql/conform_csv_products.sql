-- uses: product_parse
SELECT m.product_id, m.product_name, CAST(k.category_key AS BIGINT) AS category_id, m.unit_price, m.stock_quantity,
       m.updated_at AS updated_date
FROM merged m LEFT JOIN keys k ON lower(m.category) = k.category_name
