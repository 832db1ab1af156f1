-- uses: star
SELECT 'order_facts' AS table_name, order_fact_id AS row_id, 'fk_order_facts_date' AS constraint_name
FROM order_facts WHERE date_id NOT IN (SELECT date_id FROM date_dim)
UNION ALL SELECT 'order_facts', order_fact_id, 'fk_order_facts_product' FROM order_facts WHERE product_id NOT IN (SELECT product_id FROM product_dim)
UNION ALL SELECT 'order_facts', order_fact_id, 'fk_order_facts_customer' FROM order_facts WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)
UNION ALL SELECT 'order_facts', order_fact_id, 'fk_order_facts_category' FROM order_facts WHERE category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'order_facts', order_fact_id, 'ck_order_facts_quantity' FROM order_facts WHERE quantity <= 0
UNION ALL SELECT 'order_facts', order_fact_id, 'ck_order_facts_unit_price' FROM order_facts WHERE unit_price <= 0
UNION ALL SELECT 'order_facts', order_fact_id, 'ck_order_facts_total' FROM order_facts WHERE total_amount <= 0
UNION ALL SELECT 'product_dim', product_id, 'fk_product_dim_category' FROM product_dim WHERE category_id NOT IN (SELECT category_id FROM categories)
