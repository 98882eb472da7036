SELECT kafka_partition, kafka_offset, kafka_timestamp, order_id, store_id, total_amount,
       CASE WHEN kafka_timestamp >= '2024-04-14' THEN sales_channel END AS sales_channel
FROM messages WHERE order_id IS NOT NULL
