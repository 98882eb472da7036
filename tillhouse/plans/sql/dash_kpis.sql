SELECT count(*) AS order_count, sum(amount)::DOUBLE AS revenue, revenue / order_count AS aov,
       sum(quantity)::BIGINT AS units
FROM dashboard_sales
