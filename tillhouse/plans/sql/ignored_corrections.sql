WITH ends AS (
    SELECT first(b ORDER BY ingestion_timestamp, kafka_partition, kafka_offset) AS a,
           last(b ORDER BY ingestion_timestamp, kafka_partition, kafka_offset) AS z
    FROM bronze_transactions AS b GROUP BY order_id
)
SELECT a.order_id,
       concat_ws(',', if(a.quantity IS DISTINCT FROM z.quantity, 'quantity', NULL),
                      if(a.unit_price IS DISTINCT FROM z.unit_price, 'unit_price', NULL),
                      if(a.total_amount IS DISTINCT FROM z.total_amount, 'total_amount', NULL),
                      if(a.payment_method IS DISTINCT FROM z.payment_method, 'payment_method', NULL),
                      if(a.transaction_timestamp IS DISTINCT FROM z.transaction_timestamp,
                         'transaction_timestamp', NULL)
       ) AS changed_columns,
       a.ingestion_timestamp AS first_ingested, z.ingestion_timestamp AS last_ingested,
       coalesce(a.total_amount, coalesce(a.quantity, 1) * coalesce(a.unit_price, 0)) AS first_amount,
       coalesce(z.total_amount, coalesce(z.quantity, 1) * coalesce(z.unit_price, 0)) AS last_amount
FROM ends WHERE changed_columns != ''
