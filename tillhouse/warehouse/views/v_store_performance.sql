WITH totals AS (
    SELECT store_key, count(*) AS orders, sum(quantity) AS units, sum(cents) / 100 AS revenue
    FROM {db}.sales_in_cents GROUP BY store_key
)
SELECT store_id, store_name, region, state, city, orders AS total_orders, revenue AS total_revenue,
       revenue / orders AS avg_order_value, units AS total_units_sold
FROM totals JOIN {db}.dim_store USING (store_key)
