SELECT file_name, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category,
       TRY_CAST(fields[4] AS DOUBLE) AS unit_price
FROM csv_records
WHERE list_name = 'products' AND len(fields) = 4
  AND coalesce(regexp_full_match(fields[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), true)
