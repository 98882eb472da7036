SELECT kafka_partition,
       lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
       kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count,
       min(ingestion_timestamp) AS resumed_at
FROM bronze_transactions GROUP BY kafka_partition, kafka_offset QUALIFY missing_count > 0
