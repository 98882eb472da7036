WITH judged AS (
    SELECT v.*, v.is_current AND p.product_id IS NOT NULL
                AND (v.product_name, v.category, v.current_unit_price)
                    IS DISTINCT FROM (p.product_name, p.category, p.current_unit_price) AS outdated
    FROM product_versions AS v LEFT JOIN products AS p ON p.product_id = v.product_id
)
SELECT * EXCLUDE (outdated)
         REPLACE (if(outdated, DATE '2024-04-10', effective_to) AS effective_to,
                  is_current AND NOT outdated AS is_current)
FROM judged
UNION ALL BY NAME
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM judged WHERE is_current AND NOT outdated)
