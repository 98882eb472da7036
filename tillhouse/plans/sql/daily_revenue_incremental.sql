SELECT transaction_date AS full_date, count(*) AS total_orders,
       sum(total_amount::DECIMAL(28, 8))::DOUBLE AS total_revenue,
       count(DISTINCT store_id) AS active_stores, bool_or(inserted) AS refreshed
FROM merged_silver WHERE year(transaction_date) BETWEEN 2020 AND 2030 GROUP BY ALL
