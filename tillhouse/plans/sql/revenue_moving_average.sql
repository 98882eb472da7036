WITH days AS (
    SELECT transaction_date, sum(amount) AS amount, row_number() OVER (ORDER BY transaction_date DESC) AS age
    FROM dated_sales GROUP BY transaction_date
)
SELECT day.transaction_date AS full_date, day.amount::DOUBLE AS total_revenue,
       avg(past.amount) FILTER (past.age < day.age + 7) AS rev_7day_ma, avg(past.amount) AS rev_30day_ma
FROM days AS day JOIN days AS past ON past.age BETWEEN day.age AND day.age + 29
WHERE day.age <= 90 GROUP BY ALL
