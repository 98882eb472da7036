SELECT file_name, order_id, product_id, product_name, category, quantity, unit_price, total_amount, store_id,
       store_name, region, state, city, payment_method, customer_segment, transaction_timestamp, event_type
FROM parsed WHERE file_name IS NOT NULL
