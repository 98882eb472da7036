SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, year(day)::INT AS year,
       quarter(day)::INT AS quarter, month(day)::INT AS month, monthname(day) AS month_name,
       week(day)::INT AS week_of_year, day(day)::INT AS day_of_month, dayofweek(day)::INT + 1 AS day_of_week,
       dayname(day) AS day_name, isodow(day) > 5 AS is_weekend,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS days(day)
LEFT JOIN sales ON transaction_date = day GROUP BY day
