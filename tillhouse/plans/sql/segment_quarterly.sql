SELECT customer_segment, year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter,
       count(*) AS order_count, sum(amount)::DOUBLE AS revenue, sum(amount)::DOUBLE / count(*) AS avg_order_value
FROM dated_sales GROUP BY ALL
