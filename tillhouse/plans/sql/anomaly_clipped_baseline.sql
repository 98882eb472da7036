WITH RECURSIVE days AS (
    SELECT store_id, count(*) AS orders FROM dated_sales WHERE store_id IS NOT NULL GROUP BY store_id, transaction_date
), passes(store_id, day_count, kept, rounds) AS (
    SELECT store_id, count(*), list(orders), 0 FROM days GROUP BY store_id
    UNION ALL
    SELECT store_id, day_count, list_filter(kept, lambda n: abs(n - mean) <= reach) AS remaining, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    WHERE len(remaining) < len(kept)
)
SELECT DISTINCT ON (store_id) store_id, day_count, len(kept) AS kept_days, rounds,
       list_avg(kept) AS mean, list_stddev_pop(kept) AS std
FROM passes ORDER BY rounds DESC
