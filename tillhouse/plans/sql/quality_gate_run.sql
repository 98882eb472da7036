WITH stages(stage_no, stage, findings) AS (
    SELECT list_position(['bronze', 'silver', 'gold'], layer), layer, count(*) FILTER (unexpected_count > 0)
    FROM check_results GROUP BY layer
    UNION ALL SELECT 4, 'anomaly', count(*) FROM recent_day_scores WHERE abs(z_score) > 2 + 1e-9
)
SELECT *,
       CASE WHEN sum(findings) OVER (ORDER BY stage_no) > findings THEN 'blocked'
            WHEN findings > 0 THEN 'failed' ELSE 'passed' END AS status,
       sum(findings) OVER () = 0 AS gate_passed
FROM stages
