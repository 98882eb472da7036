WITH accepted AS (
    SELECT order_id, product_id IS NOT NULL AND store_id IS NOT NULL AS in_mart,
           coalesce(total_amount, quantity * unit_price)::DECIMAL(18, 2) AS amount
    FROM bronze_transactions LEFT JOIN times ON time_text = trim(transaction_timestamp, ' ')
    WHERE (transaction_timestamp IS NULL OR utc_time IS NOT NULL)
      AND (length(product_name) > 500 OR length(row_hash) > 256 OR length(store_name) > 200 OR length(state) > 10
           OR greatest(length(order_id), length(category), length(city)) > 100
           OR greatest(length(product_id), length(store_id), length(region), length(payment_method),
                       length(customer_segment), length(event_type), length(batch_id)) > 50) IS NOT TRUE
), loaded AS (
    SELECT order_id, count(*) FILTER (in_mart) AS copies, sum(amount) FILTER (in_mart) AS mart_amount
    FROM accepted GROUP BY order_id
)
SELECT strftime(transaction_date, '%Y%m%d')::INT AS date_key,
       CASE WHEN copies IS NULL THEN 'rejected' WHEN copies = 0 THEN 'missing_id' WHEN copies > 1 THEN 'repeated'
            WHEN mart_amount IS DISTINCT FROM amount THEN 'amount_differs' ELSE 'same' END AS outcome,
       count(*) AS order_count, coalesce(sum(copies), 0)::BIGINT AS mart_rows,
       sum(amount)::DOUBLE AS gold_revenue, coalesce(sum(mart_amount), 0)::DOUBLE AS mart_revenue
FROM sales LEFT JOIN loaded USING (order_id) GROUP BY ALL
