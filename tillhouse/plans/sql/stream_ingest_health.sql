SELECT date_trunc('hour', kafka_timestamp) AS hour_bucket, kafka_partition AS msg_partition,
       count(*) AS message_count, count(*) - count(order_id) AS dead_letters,
       count(order_id) FILTER (_is_duplicate = 'true') AS resends,
       count(order_id) FILTER (product_name || category || payment_method IS NULL) AS incomplete,
       count(order_id) FILTER (utc_time IS NULL) AS untimed,
       count(order_id) FILTER (floor(epoch(kafka_timestamp)) - floor(epoch(utc_time)) > 300) AS late
FROM messages LEFT JOIN times ON time_text = transaction_timestamp GROUP BY ALL
