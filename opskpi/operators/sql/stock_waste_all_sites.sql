SELECT upper(site_code) AS site_code, week, CAST(sum(qty) AS BIGINT) AS waste_units, count(*) AS events
FROM (SELECT * FROM (SELECT *, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week FROM stock_events WHERE event_class = 'STOCK_DELETE' AND site_code IS NOT NULL AND upper(reason) IN ('DIS', 'DON', 'RES') AND event_ms >= 1698969600000 AND NOT (sku_code LIKE 'CNS%' OR sku_code LIKE 'OPM%' OR sku_code LIKE 'XYZ%') AND qty < 10000000) e WHERE NOT (week = '2024-W13' AND sku_code = 'BAK-12-104471-1' AND qty >= 3000000)) e GROUP BY upper(site_code), week
