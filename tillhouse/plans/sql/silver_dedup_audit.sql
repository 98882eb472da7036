WITH fates AS (
    SELECT ingestion_timestamp::DATE AS ingestion_date,
           CASE WHEN row_number() OVER arrival = 1 THEN 'kept'
                WHEN (kafka_partition, kafka_offset) = first((kafka_partition, kafka_offset)) OVER arrival THEN 'replay'
                WHEN _is_duplicate = 'true' THEN 'flagged' ELSE 'other' END AS fate
    FROM bronze_transactions
    WINDOW arrival AS (PARTITION BY order_id ORDER BY ingestion_timestamp, kafka_partition, kafka_offset)
)
SELECT ingestion_date, count(*) AS bronze_rows, count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'replay') AS replays, count(*) FILTER (fate = 'flagged') AS flagged_resends,
       count(*) FILTER (fate = 'other') AS other_repeats
FROM fates GROUP BY ALL
