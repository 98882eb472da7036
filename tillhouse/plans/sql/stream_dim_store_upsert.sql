WITH listed AS (
    SELECT DISTINCT ON (store_id) store_id, struct_pack(store_name, region, state, city) AS as_listed
    FROM store_directory WHERE store_id IS NOT NULL
    ORDER BY store_name NULLS FIRST, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST
), sent AS (
    SELECT DISTINCT ON (store_id) store_id, struct_pack(store_name, region, state, city) AS as_sent
    FROM messages LEFT JOIN times ON time_text = transaction_timestamp
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL
    ORDER BY utc_time DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
)
SELECT sha256(store_id) AS store_key, store_id, unnest(coalesce(as_sent, as_listed)),
       CASE WHEN as_listed IS NULL THEN 'inserted'
            WHEN as_sent IS NULL OR as_sent IS NOT DISTINCT FROM as_listed THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM listed FULL JOIN sent USING (store_id)
