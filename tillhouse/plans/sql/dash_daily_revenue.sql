SELECT transaction_date AS full_date, sum(amount)::DOUBLE AS rev FROM dashboard_sales GROUP BY ALL
