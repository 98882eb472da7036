SELECT file_name, min(landed_at) AS landed_at, count(*) FILTER (is_first_delivery) AS rows_parsed,
       count(*) FILTER (is_first_delivery AND NOT rejected) AS rows_loaded, rows_parsed - rows_loaded AS rows_rejected,
       min(file_row) FILTER (is_first_delivery AND rejected) AS first_error_row,
       CASE WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS status,
       count(DISTINCT landed_at) - 1 AS skipped_deliveries
FROM checked_records GROUP BY file_name
