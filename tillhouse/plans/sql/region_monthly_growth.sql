WITH months AS (
    SELECT region, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
           (sum(amount) * 100)::HUGEINT AS cents, lag(cents) OVER (PARTITION BY region ORDER BY year, month) AS previous
    FROM store_sales WHERE year(transaction_date) BETWEEN 2020 AND 2030 GROUP BY region, year, month
)
SELECT region, year, month, cents / 100 AS total_revenue, previous / 100 AS prev_month,
       CASE WHEN previous > 0
            THEN sign(cents - previous) * ((abs(cents - previous) * 20000 + previous) // (2 * previous)) / 100
       END AS mom_growth_pct
FROM months
