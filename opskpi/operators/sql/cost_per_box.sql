SELECT CASE WHEN country_group = 'NORTH' THEN 'Fjordby'
     WHEN country = 'KQ' THEN 'Auckmere'
     WHEN country = 'UQ' THEN CASE WHEN site_raw = 'GRV' THEN 'Greyfield' ELSE 'UQ-undefined' END
     WHEN site_raw IN ('KX', 'KY', 'KY-unknown') THEN 'Brenmoor'
     ELSE site_raw END AS site, week,
       CAST(sum(cost) AS DOUBLE) / NULLIF(CAST(sum(boxes) AS DOUBLE), 0) AS pack_cost_per_box
FROM pack_costs
WHERE cluster = 'GLOBAL' AND week >= '2023-W01' AND site_raw NOT IN ('TEST WA', 'KX-unknown', 'Derrow', 'UQ-undefined')
GROUP BY 1, 2
