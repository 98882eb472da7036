SELECT sha256(concat_ws('||', order_id, transaction_timestamp)) AS sale_key, order_id,
       sha256(product_id) AS product_key, sha256(store_id) AS store_key,
       strftime(transaction_date, '%Y%m%d')::INT AS date_key,
       quantity, unit_price, total_amount, payment_method, customer_segment, transaction_timestamp
FROM corrected_silver
