SELECT strftime(transaction_date, '%Y%m%d')::INT AS date_key, sha256(store_id) AS store_key, count(*) AS sale_count,
       count(DISTINCT product_id) AS products, sum(amount)::DOUBLE AS total_revenue
FROM sales WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
