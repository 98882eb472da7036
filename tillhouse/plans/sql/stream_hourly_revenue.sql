SELECT date_trunc('hour', transaction_timestamp) AS hour_bucket, region, count(*) AS transaction_count,
       sum(amount)::DOUBLE AS hourly_revenue
FROM topic_sales WHERE transaction_timestamp IS NOT NULL GROUP BY ALL
