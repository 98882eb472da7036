SELECT payment_method, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       count(*) AS order_count, sum(amount)::DOUBLE AS total_revenue,
       total_revenue / nullif(sum(sum(amount)) OVER (PARTITION BY year, month), 0) AS revenue_share
FROM dated_sales GROUP BY payment_method, year, month
