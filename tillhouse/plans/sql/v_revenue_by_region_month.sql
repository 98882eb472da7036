SELECT region, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       monthname(transaction_date) AS month_name, sum(amount)::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT store_id) AS active_stores
FROM store_sales WHERE year(transaction_date) BETWEEN 2020 AND 2030 GROUP BY ALL
