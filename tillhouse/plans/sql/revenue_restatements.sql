SELECT transaction_date AS full_date,
       count(*) FILTER (NOT added) AS reported_orders, sum(if(added, 0, amount))::DOUBLE AS reported_revenue,
       count(*) FILTER (added) AS added_orders, sum(if(added, amount, 0))::DOUBLE AS added_revenue,
       max(ingestion_timestamp) AS last_changed
FROM (SELECT *, ingestion_timestamp >= transaction_date + INTERVAL 28 HOUR AS added FROM dated_sales)
GROUP BY transaction_date HAVING bool_or(added)
