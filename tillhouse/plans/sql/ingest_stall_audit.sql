WITH waits AS (
    SELECT kafka_partition, min(kafka_timestamp) AS sent, min(ingestion_timestamp) AS ingested
    FROM bronze_transactions
    GROUP BY kafka_partition, kafka_offset
    HAVING floor(epoch(ingested)) - floor(epoch(sent)) > 300
), marked AS (
    SELECT *, coalesce(sent > max(ingested) OVER earlier, true) AS opens_a_stall
    FROM waits
    WINDOW earlier AS (PARTITION BY kafka_partition ORDER BY sent ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (opens_a_stall) OVER (PARTITION BY kafka_partition ORDER BY sent) AS stall_no
    FROM marked
)
SELECT kafka_partition, min(sent) AS first_sent, max(ingested) AS caught_up_at, count(*) AS delayed_messages
FROM numbered
GROUP BY kafka_partition, stall_no
