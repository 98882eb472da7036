SELECT date_trunc('hour', transaction_timestamp) AS hour_bucket, count(*) AS transaction_count,
       sum(amount)::DOUBLE AS hourly_revenue
FROM sales WHERE transaction_timestamp >= '2024-04-09 16:00:00' GROUP BY ALL
