WITH calendar AS (
    SELECT strftime(day, '%Y%m%d') AS date_key
    FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS days(day)
), cells(model, column_name, cell) AS (
    SELECT 'raw_transactions', unnest(['order_id', 'product_id', 'store_id']), unnest([order_id, product_id, store_id])
    FROM raw_transactions
    UNION ALL
    SELECT 'stg_transactions', unnest(['order_id', 'product_id', 'store_id']), unnest([order_id, product_id, store_id])
    FROM staged
    UNION ALL
    SELECT 'fact_sales', unnest(['sale_key', 'product_key', 'store_key', 'date_key']),
           unnest([sale_key, product_key, store_key, date_key::VARCHAR])
    FROM mart_facts
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM staged_products
    UNION ALL SELECT 'stg_stores', 'store_id', store_id FROM staged_stores
    UNION ALL SELECT 'dim_product', 'product_key', sha256(product_id) FROM staged_products
    UNION ALL SELECT 'dim_store', 'store_key', sha256(store_id) FROM staged_stores
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM calendar
), tallies AS (
    SELECT model, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL
), tests(model, column_name, test_name) AS (
    SELECT 'raw_transactions', unnest(['order_id', 'product_id', 'store_id']), 'not_null'
    UNION ALL SELECT 'stg_transactions', unnest(['product_id', 'store_id']), 'not_null'
    UNION ALL SELECT 'fact_sales', unnest(['product_key', 'store_key', 'date_key']), 'not_null'
    UNION ALL SELECT 'fact_sales', unnest(['product_key', 'store_key', 'date_key']), 'relationships'
    UNION ALL SELECT *, unnest(['not_null', 'unique']) FROM (VALUES
        ('stg_transactions', 'order_id'), ('stg_products', 'product_id'), ('stg_stores', 'store_id'),
        ('fact_sales', 'sale_key'), ('dim_product', 'product_key'), ('dim_store', 'store_key'), ('dim_date', 'date_key')
    )
), results(model, column_name, test_name, failures) AS (
    SELECT model, column_name, test_name, coalesce(sum(CASE test_name
        WHEN 'not_null' THEN if(cell IS NULL, copies, 0)
        WHEN 'unique' THEN (cell IS NOT NULL AND copies > 1)::INT
        ELSE if(cell NOT IN (SELECT cell FROM tallies WHERE model LIKE 'dim%'), copies, 0)
    END), 0)
    FROM tests LEFT JOIN tallies USING (model, column_name) GROUP BY model, column_name, test_name
    UNION ALL
    SELECT 'fact_sales', 'total_amount', 'positive_revenue', count(*) FROM mart_facts WHERE total_amount < 0
)
SELECT * REPLACE (failures::BIGINT AS failures), failures = 0 AS passed FROM results
