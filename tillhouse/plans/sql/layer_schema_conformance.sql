WITH facts AS (
    SELECT sha256(concat_ws('||', order_id, transaction_timestamp)) AS sale_key, order_id,
           sha256(product_id) AS product_key, sha256(store_id) AS store_key,
           strftime(transaction_date, '%Y%m%d')::INT AS date_key,
           quantity, unit_price, total_amount, payment_method, customer_segment, transaction_timestamp
    FROM silver
), silver_nulls AS (
    SELECT count(*) - count(COLUMNS(*)) AS '\0', 0 AS processed_timestamp FROM silver
), fact_nulls AS (
    SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM facts
), layers(layer, counts, must_be_filled) AS (
    SELECT 'silver', to_json(silver_nulls), ['order_id', 'product_id', 'store_id'] FROM silver_nulls
    UNION ALL
    SELECT 'fact_sales', to_json(fact_nulls), ['sale_key', 'order_id', 'product_key', 'store_key', 'date_key']
    FROM fact_nulls
)
SELECT layer, column_name, list_position(json_keys(counts), column_name) AS column_no,
       list_contains(must_be_filled, column_name) AS required, (counts ->> column_name)::BIGINT AS null_count,
       NOT required OR null_count = 0 AS conforms
FROM (SELECT *, unnest(json_keys(counts)) AS column_name FROM layers)
