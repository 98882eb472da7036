WITH spellings AS (
    SELECT 'product_id' AS column_name, product_id AS spelling, count(*) AS orders FROM silver GROUP BY product_id
    UNION ALL
    SELECT 'store_id', store_id, count(*) FROM silver GROUP BY store_id
)
SELECT column_name, last(spelling ORDER BY orders, spelling) AS usual_id, count(*) AS spellings,
       sum(orders)::BIGINT AS order_count, order_count - max(orders) AS stray_orders
FROM spellings GROUP BY column_name, upper(trim(spelling, ' ')) HAVING count(spelling) > 1
