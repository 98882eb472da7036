WITH days AS (
    SELECT store_id, transaction_date AS sale_date, sum(amount)::DOUBLE AS revenue
    FROM dated_sales WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT *, avg(revenue) OVER before AS mean, stddev_pop(revenue) OVER before AS std, (revenue - mean) / std AS z_score,
       if(z_score > 0, 'spike', 'drop') AS direction, if(abs(z_score) > 3 + 1e-9, 'CRITICAL', 'WARNING') AS severity
FROM days WINDOW before AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 30 AND min(revenue) OVER before < max(revenue) OVER before AND abs(z_score) > 2 + 1e-9
