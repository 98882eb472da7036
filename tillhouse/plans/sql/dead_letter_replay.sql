WITH judged AS (
    SELECT *,
           CASE WHEN product_id IS NULL OR store_id IS NULL OR utc_time IS NULL THEN 'unusable'
                WHEN EXISTS (SELECT 1 FROM messages AS m
                             WHERE m.order_id IS NOT NULL AND m.product_id = d.product_id AND m.store_id = d.store_id
                               AND m.transaction_timestamp = d.transaction_timestamp) THEN 'known'
                WHEN row_number() OVER (PARTITION BY product_id, store_id, transaction_timestamp
                                        ORDER BY kafka_timestamp, kafka_partition, kafka_offset) > 1 THEN 'repeat'
                ELSE 'replayed' END AS outcome
    FROM (SELECT DISTINCT * FROM messages WHERE order_id IS NULL) AS d
    LEFT JOIN times ON time_text = transaction_timestamp
)
SELECT kafka_partition, kafka_offset, outcome,
       if(outcome = 'replayed',
          regexp_replace(sha256(to_json([product_id, store_id, transaction_timestamp])::VARCHAR),
                         '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-8\4-\5'), NULL) AS order_id,
       store_id, total_amount
FROM judged
