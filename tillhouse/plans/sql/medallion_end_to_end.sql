SELECT transaction_date AS full_date, year(full_date)::INT AS year, monthname(full_date) AS month_name,
       dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_units_sold, sum(amount)::DOUBLE AS total_revenue,
       sum(amount)::DOUBLE / count(*) AS avg_order_value, count(DISTINCT store_id) AS active_stores
FROM topic_sales WHERE year(transaction_date) BETWEEN 2020 AND 2030 GROUP BY transaction_date
