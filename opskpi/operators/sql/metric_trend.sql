SELECT site, week, metric,
       CAST(sum(CASE WHEN metric LIKE '%| Hours' THEN 60.0 ELSE 1.0 END * numerator / NULLIF(denominator, 0)) AS DOUBLE) AS value
FROM metric_facts
WHERE year >= 2024 AND site IN ('Ashby Vale', 'Brenmoor')
  AND metric IN ('Labour | Worked | Production | Hours', 'Labour | Worked | Support | Hours',
                 'Quality | Assembly | Error Rate [W-1]', 'Quality | Kitting | Error Rate [W-1]')
GROUP BY site, week, metric
ORDER BY site, metric, week NULLS FIRST
