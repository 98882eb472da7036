WITH closing AS (
    SELECT DISTINCT ON (product_id, transaction_date) * FROM dated_sales WHERE product_id IS NOT NULL
    ORDER BY transaction_timestamp DESC, order_id DESC
), changes AS (
    SELECT * FROM closing
    QUALIFY (product_name, category, unit_price) IS DISTINCT FROM
            lag((product_name, category, unit_price)) OVER (PARTITION BY product_id ORDER BY transaction_date)
)
SELECT product_id, (row_number() OVER by_day)::INT AS version_no,
       product_name, category, unit_price AS current_unit_price,
       transaction_date AS effective_from, lead(transaction_date) OVER by_day AS effective_to,
       effective_to IS NULL AS is_current
FROM changes WINDOW by_day AS (PARTITION BY product_id ORDER BY transaction_date)
