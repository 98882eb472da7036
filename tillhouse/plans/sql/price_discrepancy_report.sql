SELECT store_id, date_trunc('month', transaction_timestamp)::DATE AS sale_month, count(*) AS sale_count,
       count(*) FILTER (unit_price < catalog_unit_price) AS below_count,
       count(*) FILTER (unit_price > catalog_unit_price) AS above_count,
       round(sum(quantity * (unit_price::DECIMAL(24, 6) - catalog_unit_price::DECIMAL(24, 6))), 2)::DOUBLE AS price_gap,
       (below_count + above_count) / sale_count AS discrepancy_share
FROM enriched GROUP BY store_id, sale_month
