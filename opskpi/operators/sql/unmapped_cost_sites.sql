SELECT country_group, country, site_raw, count(*) AS cost_rows, CAST(sum(boxes) AS BIGINT) AS boxes
FROM pack_costs WHERE cluster = 'GLOBAL' AND NOT coalesce((country_group = 'NORTH' OR country IN ('KQ', 'UQ') OR site_raw IN ('KX', 'KY', 'KY-unknown')), false)
GROUP BY country_group, country, site_raw
