SELECT file_name, fields[1] AS store_id, fields[2] AS store_name,
       fields[3] AS region, fields[4] AS state, fields[5] AS city
FROM csv_records WHERE list_name = 'stores' AND len(fields) = 5
