SELECT CASE grouping(region, state, city, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'region' ELSE 'total'
       END AS geo_level,
       region, state, city, store_id,
       count(*) AS order_count, count(DISTINCT store_id) AS store_count, sum(amount)::DOUBLE AS total_revenue
FROM store_sales GROUP BY ROLLUP (region, state, city, store_id) HAVING count(*) > 0
