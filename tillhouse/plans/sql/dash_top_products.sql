SELECT product_name, category, sum(amount)::DOUBLE AS rev
FROM product_sales WHERE transaction_date BETWEEN '2024-03-11' AND '2024-04-10'
GROUP BY ALL ORDER BY rev DESC, product_name, category LIMIT 10
