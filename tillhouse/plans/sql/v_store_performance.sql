SELECT store_id, store_name, region, state, city, count(*) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
       sum(amount)::DOUBLE / count(*) AS avg_order_value, sum(quantity)::BIGINT AS total_units_sold
FROM store_sales GROUP BY ALL
