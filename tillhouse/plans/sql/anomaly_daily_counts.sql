SELECT * REPLACE (round(mean, 2) AS mean, round(std, 2) AS std, round(z_score, 2) AS z_score),
       if(z_score > 0, 'spike', 'drop') AS direction, if(abs(z_score) > 3 + 1e-9, 'CRITICAL', 'WARNING') AS severity
FROM recent_day_scores WHERE abs(z_score) > 2 + 1e-9
