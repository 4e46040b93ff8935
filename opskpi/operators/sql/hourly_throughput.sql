SELECT site, CAST(minute_at AS DATE) AS date, week, CAST(hour(minute_at) AS INTEGER) AS hour,
       CAST(sum(boxes) AS BIGINT) AS boxes
FROM line_minutes
WHERE minute_at >= TIMESTAMP '2024-01-01 00:00:00' AND minute_at < TIMESTAMP '2025-01-01 00:00:00'
  AND hour(minute_at) NOT IN (0, 1, 2, 22, 23)
GROUP BY 1, 2, 3, 4
