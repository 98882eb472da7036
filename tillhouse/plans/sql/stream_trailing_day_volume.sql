WITH steps AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, transaction_timestamp) AS step, count(*) AS orders, sum(amount) AS amount
    FROM topic_sales WHERE transaction_timestamp IS NOT NULL GROUP BY ALL
)
SELECT window_end, sum(orders)::BIGINT AS transaction_count, sum(amount)::DOUBLE AS revenue
FROM (SELECT step + unnest(range(1, 289)) * INTERVAL 5 MINUTES AS window_end, orders, amount FROM steps) GROUP BY ALL
