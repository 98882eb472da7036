SELECT sha256(product_id) AS product_key, *,
       DATE '2024-04-10' AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM staged_products
