WITH fates AS (
    SELECT ingestion_timestamp::DATE AS ingestion_date, total_amount::DECIMAL(18, 2) AS amount,
           CASE WHEN arrival_no > 1 THEN 'repeat'
                WHEN transaction_date IS NULL OR year(transaction_date) NOT BETWEEN 2020 AND 2030 THEN 'no date'
                WHEN store_id IS NULL THEN 'no store' WHEN product_id IS NULL THEN 'no product' ELSE 'star' END AS fate
    FROM cleaned WHERE origin = 'bronze'
)
SELECT ingestion_date, count(*) AS bronze_rows, count(*) FILTER (fate != 'repeat') AS silver_orders,
       sum(if(fate != 'repeat', amount, 0))::DOUBLE AS silver_revenue,
       count(*) FILTER (fate = 'no date') AS no_date_orders, count(*) FILTER (fate = 'no store') AS no_store_orders,
       count(*) FILTER (fate = 'no product') AS no_product_orders, count(*) FILTER (fate = 'star') AS star_orders,
       sum(if(fate = 'star', amount, 0))::DOUBLE AS star_revenue
FROM fates GROUP BY ALL
