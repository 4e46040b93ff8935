SELECT site, week, line_area, avg(boxes) AS boxes_per_hour FROM (
  SELECT site, line_area, week, CAST(minute_at AS DATE) AS d, hour(minute_at) AS h, sum(boxes) AS boxes
  FROM line_minutes
  WHERE minute_at >= TIMESTAMP '2024-01-01 00:00:00' AND minute_at < TIMESTAMP '2025-01-01 00:00:00'
    AND hour(minute_at) NOT IN (0, 1, 2, 22, 23) AND line_area IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
) x GROUP BY site, week, line_area
