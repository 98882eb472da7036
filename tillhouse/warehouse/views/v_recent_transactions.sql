-- The present is the real time in UTC, unless the report clock has been stopped.
WITH start AS (
    SELECT coalesce(max(stopped_at),
                    TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(current_timestamp()))
           - INTERVAL 24 HOURS AS since
    FROM {db}.report_clock
)
SELECT date(transaction_timestamp)::TIMESTAMP_NTZ + INTERVAL 1 HOUR * hour(transaction_timestamp) AS hour_bucket,
       count(*) AS transaction_count, sum(cents) / 100 AS hourly_revenue
FROM {db}.sales_in_cents
WHERE date_key >= (SELECT year(since) * 10000 + month(since) * 100 + day(since) FROM start)
  AND transaction_timestamp >= (SELECT since FROM start)
GROUP BY ALL
