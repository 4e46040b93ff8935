SELECT site, line_area, stopped_at, resumed_at, CAST(floor(epoch(resumed_at - stopped_at) / 60) AS BIGINT) AS idle_minutes
FROM (
  SELECT site, line_area, minute_at AS stopped_at,
         min(minute_at) OVER (PARTITION BY site, line_area, CAST(minute_at AS DATE) ORDER BY minute_at
                              ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS resumed_at
  FROM (SELECT site, line_area, minute_at FROM line_minutes
        WHERE year(minute_at) = 2024 AND hour(minute_at) BETWEEN 3 AND 21 AND boxes > 0 AND line_area IS NOT NULL
        GROUP BY ALL) t
) s WHERE resumed_at - stopped_at >= INTERVAL 30 MINUTES
