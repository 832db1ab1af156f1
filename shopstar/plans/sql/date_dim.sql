WITH span AS (SELECT year(min(order_date)) AS y0, year(max(order_date)) AS y1 FROM order_headers),
days AS (
  SELECT CAST(generate_series AS DATE) AS d
  FROM span, generate_series(make_timestamp(y0, 1, 1, 0, 0, 0), make_timestamp(y1, 12, 31, 0, 0, 0), INTERVAL 1 DAY)
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday,
       CAST(floor((dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_number,
       monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month
FROM days
