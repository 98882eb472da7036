WITH readings (reading, since) AS (
    VALUES ('before', TIMESTAMP '2023-09-30'), ('after', TIMESTAMP '2024-04-09 16:00:00')
),
published AS (
    SELECT *, total_amount::DECIMAL(18, 2) AS amount, year(transaction_date) BETWEEN 2020 AND 2030 AS in_calendar,
           strftime(transaction_date, '%Y%m') AS month,
           first(region) OVER (PARTITION BY reading, store_id
                               ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) AS store_region
    FROM merged_silver JOIN readings ON reading = 'after' OR NOT inserted
    QUALIFY product_id IS NOT NULL AND store_id IS NOT NULL AND transaction_date IS NOT NULL
),
-- Each sale with the row of each view that it counts in.
placed AS (
    SELECT reading, amount, unnest([
        {'view_name': 'v_daily_revenue', 'counts': in_calendar, 'view_row': [transaction_date::VARCHAR]},
        ('v_top_products', true, [product_id]),
        ('v_store_performance', true, [store_id]),
        ('v_revenue_by_region_month', in_calendar, [store_region, month]),
        ('v_payment_analysis', in_calendar, [payment_method, month]),
        ('v_recent_transactions', transaction_timestamp >= since, [date_trunc('hour', transaction_timestamp)::VARCHAR])
    ], max_depth := 2) FROM published
)
SELECT reading, view_name, count(DISTINCT view_row) AS row_count, count(view_row) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT reading, unnest(['v_daily_revenue', 'v_top_products', 'v_store_performance', 'v_revenue_by_region_month',
                              'v_payment_analysis', 'v_recent_transactions']) AS view_name FROM readings)
LEFT JOIN (SELECT * FROM placed WHERE counts) USING (reading, view_name) GROUP BY ALL
