WITH listed AS (
    SELECT product_id, min(unit_price) AS listed_price FROM product_catalog WHERE product_id IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT product_id, current_unit_price AS sold_price, count(*) AS orders
    FROM sales JOIN products USING (product_id) GROUP BY ALL
)
SELECT product_id, listed_price, sold_price, coalesce(orders, 0) AS order_count,
       CASE WHEN listed.product_id IS NULL THEN 'unlisted' WHEN orders IS NULL THEN 'unsold'
            WHEN listed_price = sold_price THEN 'same' ELSE 'price_differs' END AS status
FROM listed FULL JOIN sold USING (product_id)
