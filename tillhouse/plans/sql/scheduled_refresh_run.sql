WITH latest AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category, unit_price AS current_unit_price
    FROM merged_silver WHERE product_id IS NOT NULL ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC
), versions AS (
    SELECT product_id FROM product_versions
    UNION ALL
    SELECT product_id FROM (
        SELECT * FROM latest
        EXCEPT SELECT product_id, product_name, category, current_unit_price FROM product_versions WHERE is_current
    )
)
SELECT unnest(['silver', 'fact_sales']) AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS total_amount
FROM merged_silver
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM versions
UNION ALL SELECT 'dim_store', count(DISTINCT store_id), count(DISTINCT store_id), NULL FROM merged_silver
UNION ALL SELECT unnest(['dim_date', 'mart_dim_date']), count(*), count(*), NULL
          FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
UNION ALL SELECT 'mart_fact_sales', count(*), count(DISTINCT sale_key), sum(total_amount::DECIMAL(28, 8))
          FROM mart_facts
UNION ALL SELECT 'mart_dim_product', count(*), count(DISTINCT product_id), NULL FROM staged_products
UNION ALL SELECT 'mart_dim_store', count(*), count(DISTINCT store_id), NULL FROM staged_stores
