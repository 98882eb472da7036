SELECT category, date_trunc('month', transaction_date)::DATE AS sale_month,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'return') AS returns,
       count(*) FILTER (event_type = 'exchange') AS exchanges,
       returns / nullif(purchases, 0) AS return_rate,
       sum(if(event_type = 'return', abs(amount), 0))::DOUBLE AS returned_value,
       sum(if(event_type = 'return' AND amount > 0, amount, 0))::DOUBLE AS counted_as_revenue
FROM dated_sales
GROUP BY category, sale_month
