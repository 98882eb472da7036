SELECT dayname(transaction_date) AS day_name, hour(transaction_timestamp)::INT AS hour_of_day, count(*) AS txn_count,
       sum(amount)::DOUBLE AS revenue
FROM dated_sales GROUP BY ALL
