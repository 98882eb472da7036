WITH totals AS (
    SELECT product_id, product_name, category, sum(amount) AS revenue, greatest(sum(amount), 0) AS earned
    FROM product_sales GROUP BY ALL
)
SELECT product_id, product_name, category, revenue::DOUBLE AS total_revenue,
       (sum(earned) OVER (ORDER BY revenue DESC) - sum(earned) OVER (PARTITION BY revenue))
       / nullif(sum(earned) OVER (), 0) AS share_ahead,
       CASE WHEN share_ahead < 0.8 THEN 'A' WHEN share_ahead < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM totals
