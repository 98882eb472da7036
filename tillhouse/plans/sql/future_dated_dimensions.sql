WITH descriptions AS (
    SELECT 'product' AS dimension, product_id AS id, transaction_timestamp, order_id,
           ['product_name', 'category', 'unit_price'] AS names, [product_name, category, unit_price::VARCHAR] AS texts
    FROM silver
    UNION ALL
    SELECT 'store', store_id, transaction_timestamp, order_id,
           ['store_name', 'region', 'state', 'city'], [store_name, region, state, city]
    FROM silver
), latest AS (
    SELECT *, transaction_timestamp > TIMESTAMP '2024-04-10 16:00:00' AS ahead FROM descriptions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, id, ahead ORDER BY transaction_timestamp DESC, order_id DESC) = 1
)
SELECT dimension, id, shown.transaction_timestamp AS frozen_until,
       array_to_string(
           list_filter(credible.names, lambda name, place: shown.texts[place] IS DISTINCT FROM credible.texts[place]),
           ','
       ) AS outdated_columns
FROM (FROM latest WHERE ahead) AS shown LEFT JOIN (FROM latest WHERE NOT ahead) AS credible USING (dimension, id)
