WITH timed AS (
    SELECT date_trunc('hour', transaction_timestamp) AS hour_bucket, amount,
           ingestion_timestamp >= hour_bucket + INTERVAL 90 MINUTES AS late
    FROM topic_sales WHERE transaction_timestamp IS NOT NULL
)
SELECT hour_bucket, count(*) FILTER (NOT late) AS closed_count, sum(if(late, 0, amount))::DOUBLE AS closed_revenue,
       count(*) FILTER (late) AS late_count, sum(if(late, amount, 0))::DOUBLE AS late_revenue
FROM timed GROUP BY ALL
