WITH days AS (
    SELECT date_key, count(*) AS orders, sum(quantity) AS units, sum(cents) / 100 AS revenue,
           count(DISTINCT store_key) AS active_stores
    FROM {db}.sales_in_cents GROUP BY date_key
)
SELECT full_date, year, month_name, day_name, is_weekend, orders AS total_orders, units AS total_units_sold,
       revenue AS total_revenue, revenue / orders AS avg_order_value, active_stores
FROM days JOIN {db}.dim_date USING (date_key)
