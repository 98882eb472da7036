SELECT store_id, date_trunc('month', ingestion_timestamp)::DATE AS ingestion_month, count(*) AS order_count,
       count(*) - count(lag_seconds) AS untimed_orders, count(*) FILTER (is_late_arrival) AS late_orders,
       late_orders / order_count AS late_share, max(lag_seconds) AS max_lag_seconds,
       sum(if(is_late_arrival, amount, 0))::DOUBLE AS late_revenue
FROM sales GROUP BY store_id, ingestion_month
