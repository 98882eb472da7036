-- The calendar has one short row per day, so it is safe to broadcast.
WITH store_months AS (
    SELECT /*+ BROADCAST(days) */ store_key, year, month, month_name, count(*) AS orders, sum(cents) AS cents
    FROM {db}.sales_in_cents JOIN {db}.dim_date AS days USING (date_key) GROUP BY ALL
)
SELECT region, year, month, month_name, sum(cents) / 100 AS total_revenue, sum(orders) AS total_orders,
       count(*) AS active_stores
FROM store_months JOIN {db}.dim_store USING (store_key) GROUP BY ALL
