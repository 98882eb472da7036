SELECT *, unexpected_count / element_count AS failure_rate FROM (
    SELECT ingestion_timestamp::DATE AS ingestion_date,
           unnest(['not_null', 'not_null', 'between', 'between', 'in_set']) AS expectation,
           unnest(['order_id', 'product_id', 'quantity', 'unit_price', 'payment_method']) AS column_name,
           count(*) AS element_count,
           unnest([
               count(*) - count(order_id),
               count(*) - count(product_id),
               count(*) FILTER (quantity NOT BETWEEN 1 AND 10000),
               count(*) FILTER (unit_price NOT BETWEEN 0 AND 100000),
               count(*) FILTER (payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'mobile_pay', 'unknown'))
           ]) AS unexpected_count
    FROM silver GROUP BY ingestion_date
)
