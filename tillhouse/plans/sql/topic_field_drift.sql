SELECT field_name, count(*) AS message_count, min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent
FROM (
    SELECT unnest(list_distinct(json_keys(TRY_CAST(raw_json AS JSON)))) AS field_name, kafka_timestamp
    FROM messages
    WHERE order_id IS NOT NULL
)
WHERE field_name NOT IN ('order_id', 'product_id', 'product_name', 'category', 'quantity', 'unit_price',
                         'total_amount', 'store_id', 'store_name', 'region', 'state', 'city', 'payment_method',
                         'customer_segment', 'transaction_timestamp', 'event_type', '_is_duplicate')
GROUP BY ALL
