SELECT country_group, country, site_raw, CASE WHEN country_group = 'NORTH' THEN 'Fjordby'
     WHEN country = 'KQ' THEN 'Auckmere'
     WHEN country = 'UQ' THEN CASE WHEN site_raw = 'GRV' THEN 'Greyfield' ELSE 'UQ-undefined' END
     WHEN site_raw IN ('KX', 'KY', 'KY-unknown') THEN 'Brenmoor'
     ELSE site_raw END AS site
FROM (SELECT DISTINCT country_group, country, site_raw FROM pack_costs) k
