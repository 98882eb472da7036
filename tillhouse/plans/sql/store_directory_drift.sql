WITH listed AS (
    SELECT DISTINCT ON (store_id) * FROM store_directory WHERE store_id IS NOT NULL
    ORDER BY store_name NULLS FIRST, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST
), sold AS (
    SELECT store_id, store_name, region, state, city, count(*) AS orders FROM store_sales GROUP BY ALL
), compared AS (
    SELECT store_id, orders, listed.store_id IS NOT NULL AS is_listed,
           concat_ws(',', if(listed.store_name IS DISTINCT FROM sold.store_name, 'store_name', NULL),
                          if(listed.region IS DISTINCT FROM sold.region, 'region', NULL),
                          if(listed.state IS DISTINCT FROM sold.state, 'state', NULL),
                          if(listed.city IS DISTINCT FROM sold.city, 'city', NULL)) AS differences
    FROM listed FULL JOIN sold USING (store_id)
)
SELECT store_id, coalesce(orders, 0) AS order_count,
       CASE WHEN NOT is_listed THEN 'unlisted' WHEN orders IS NULL THEN 'idle'
            WHEN differences = '' THEN 'same' ELSE 'outdated' END AS status,
       CASE WHEN status = 'outdated' THEN differences END AS outdated_columns
FROM compared
