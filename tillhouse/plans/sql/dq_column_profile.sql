WITH as_text AS (
    SELECT date_trunc('month', ingestion_timestamp)::DATE AS ingestion_month,
           COLUMNS(['order_id', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'total_amount',
                    'store_id', 'store_name', 'region', 'state', 'city', 'payment_method', 'customer_segment',
                    'transaction_timestamp', 'event_type'])::VARCHAR
    FROM bronze_transactions
), cells AS (
    SELECT *, column_name NOT IN ('quantity', 'unit_price', 'total_amount') AS is_text
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_month))))
)
SELECT ingestion_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM cells GROUP BY ingestion_month, column_name, is_text
