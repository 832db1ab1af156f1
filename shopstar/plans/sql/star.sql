-- The star schema over the normalized source, as DuckDB common table expressions.
WITH date_dim AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
         d AS calendar_date, year(d) AS year, month(d) AS month,
         monthname(d) AS month_name, dayname(d) AS day_name, strftime(d, '%Y-%m') AS year_month
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY))
),
product_dim AS (
  SELECT p.product_id, p.product_name, p.category_id, c.category_name, p.unit_price AS list_price
  FROM products p JOIN categories c ON p.category_id = c.category_id
),
customer_dim AS (
  SELECT customer_id, first_name, last_name, email,
         coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
         coalesce(country, 'Unknown') AS country, registration_date
  FROM customers
),
order_facts AS (
  SELECT i.order_item_id AS order_fact_id, i.order_id, i.product_id, h.customer_id,
         CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS date_id,
         p.category_id, i.quantity, i.unit_price, i.item_total AS total_amount,
         coalesce(lower(trim(h.order_status)), 'unknown') AS order_status
  FROM order_items i
  JOIN order_headers h ON i.order_id = h.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE h.customer_id IN (SELECT customer_id FROM customers)
    AND p.category_id IN (SELECT category_id FROM categories)
)
