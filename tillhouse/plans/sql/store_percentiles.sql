SELECT store_id, store_name, region, state, sum(amount)::DOUBLE AS total_revenue, count(*) AS total_orders,
       (ntile(4) OVER (ORDER BY sum(amount) DESC, store_id))::INT AS revenue_quartile,
       percent_rank() OVER (ORDER BY sum(amount)) AS revenue_percentile
FROM store_sales GROUP BY store_id, store_name, region, state
