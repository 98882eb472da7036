SELECT file_name, file_row, order_id, product_id, product_name, category, TRY_CAST(quantity AS INT) AS quantity,
       TRY_CAST(unit_price AS DOUBLE) AS unit_price, TRY_CAST(total_amount AS DOUBLE) AS total_amount,
       store_id, store_name, region, state, city, payment_method, customer_segment, utc_time AS transaction_timestamp,
       event_type, batch_id, 'kafka' AS source_system, row_hash
FROM checked_records WHERE is_first_delivery AND NOT rejected
