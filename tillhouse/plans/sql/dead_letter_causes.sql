SELECT kafka_timestamp::DATE AS sent_date,
       CASE WHEN coalesce(trim(raw_json, ' '), '') = '' THEN 'no value'
            WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN 'no order id'
            WHEN regexp_matches(raw_json, '^\s*\{') THEN 'broken object'
            ELSE 'not an object' END AS cause,
       count(*) AS message_count, count(DISTINCT kafka_key) AS senders
FROM messages
WHERE order_id IS NULL
GROUP BY ALL
