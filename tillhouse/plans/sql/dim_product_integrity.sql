WITH linked AS (
    SELECT *, lag(coalesce(effective_to, 'infinity'))
              OVER (PARTITION BY product_id ORDER BY effective_from, effective_to NULLS LAST) AS previous_end
    FROM product_versions
)
SELECT product_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_rows,
       count(*) - count(DISTINCT product_key) AS reused_keys,
       count(*) FILTER (effective_from > previous_end) AS gap_count,
       count(*) FILTER (effective_from < previous_end) AS overlap_count,
       current_rows = 1 AND gap_count = 0 AND overlap_count = 0 AS is_sound
FROM linked GROUP BY product_id
