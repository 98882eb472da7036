-- The calendar has one short row per day, so it is safe to broadcast.
WITH methods AS (
    SELECT /*+ BROADCAST(days) */ payment_method, year, month, count(*) AS order_count, sum(cents) AS cents
    FROM {db}.sales_in_cents JOIN {db}.dim_date AS days USING (date_key) GROUP BY ALL
)
SELECT payment_method, year, month, order_count, cents / 100 AS total_revenue,
       try_divide(cents, sum(cents) OVER (PARTITION BY year, month)) AS revenue_share
FROM methods
