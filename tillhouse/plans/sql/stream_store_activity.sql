WITH sent AS (
    SELECT DISTINCT decode(msg_key) AS store_id, msg_partition, msg_offset, msg_timestamp
    FROM topic_messages WHERE msg_key IS NOT NULL
), starts AS (
    SELECT store_id, msg_timestamp AS first_seen FROM sent
    QUALIFY coalesce(lag(msg_timestamp) OVER (PARTITION BY store_id ORDER BY msg_timestamp)
                     < msg_timestamp - INTERVAL 30 MINUTES, true)
)
SELECT sent.store_id, first_seen, max(msg_timestamp) AS last_seen, count(*) AS message_count
FROM sent ASOF JOIN starts ON starts.store_id = sent.store_id AND msg_timestamp >= first_seen GROUP BY ALL
