SELECT product_id, product_name, category, sum(amount)::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_units,
       (rank() OVER (PARTITION BY category ORDER BY sum(amount) DESC))::INT AS category_rank
FROM product_sales GROUP BY product_id, product_name, category QUALIFY category_rank <= 10
