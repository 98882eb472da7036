SELECT 'product' AS dimension, product_id AS missing_value, count(*) AS orphan_orders
FROM silver ANTI JOIN product_versions USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'store', store_id, count(*)
FROM silver ANTI JOIN store_directory USING (store_id) WHERE store_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'date', strftime(transaction_date, '%Y%m%d'), count(*)
FROM silver WHERE year(transaction_date) NOT BETWEEN 2020 AND 2030 GROUP BY ALL
