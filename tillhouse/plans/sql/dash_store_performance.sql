SELECT store_name, region, sum(amount)::DOUBLE AS rev
FROM dashboard_sales GROUP BY ALL ORDER BY rev DESC, store_name NULLS FIRST, region LIMIT 15
