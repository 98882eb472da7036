SELECT product_id, product_name, category, sum(amount)::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_units,
       count(*) AS total_orders, (rank() OVER (ORDER BY sum(amount) DESC))::INT AS revenue_rank
FROM product_sales GROUP BY product_id, product_name, category
