SELECT date_trunc('hour', transaction_timestamp) AS hr, count(*) AS cnt
FROM sales WHERE transaction_timestamp >= '2024-04-09 16:00:00' GROUP BY ALL
