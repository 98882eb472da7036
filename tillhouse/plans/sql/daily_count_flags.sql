WITH days AS (
    SELECT transaction_date, count(*) AS orders, row_number() OVER (ORDER BY transaction_date) AS day_no
    FROM dated_sales GROUP BY transaction_date
), scores AS (
    SELECT day.transaction_date, day.orders, avg(past.orders) AS mean, stddev_samp(past.orders) AS std,
           if(std = 0, 0, (day.orders - mean) / std) AS z
    FROM days AS day JOIN days AS past ON day.day_no - past.day_no BETWEEN 1 AND 30
    GROUP BY day.transaction_date, day.orders HAVING count(*) >= 2
)
SELECT transaction_date AS full_date, orders AS txn_count, round(mean, 2) AS avg_30d, round(std, 2) AS std_30d,
       if(abs(z) > 2 + 1e-9, 'ANOMALY', 'NORMAL') AS flag, round(z, 2) AS z_score
FROM scores
