WITH pw AS (
SELECT DISTINCT l.site_code, l.week, l.supplier, l.sku_code, l.waste_units, l.source, l.sku_category, l.unit_id,
       c.sku_name, c.packaging, coalesce(t1.price, t2.price, t3.price, t4.price) AS price,
       CAST(cal.month AS INTEGER) AS month, CAST(cal.quarter AS INTEGER) AS quarter, CAST(cal.year AS INTEGER) AS year
FROM (SELECT site_code, week, supplier, sku_code, source, sku_category, unit_id, po_id, waste_units FROM (SELECT upper(e.site_code) AS site_code, e.week, CASE WHEN p.supplier IS NULL THEN 'Unmapped' WHEN upper(p.supplier) LIKE '% AV' OR upper(p.supplier) LIKE '% BR' THEN left(p.supplier, length(p.supplier) - 3) ELSE p.supplier END AS supplier, e.sku_code,
       'Inventory' AS source, left(e.sku_code, 3) AS sku_category, e.unit_id, e.po_id,
       CAST(sum(e.qty) AS BIGINT) AS waste_units
FROM (SELECT * FROM (SELECT *, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week FROM stock_events WHERE event_class = 'STOCK_DELETE' AND site_code IN ('av', 'br') AND upper(reason) IN ('DIS', 'DON', 'RES') AND event_ms >= 1698969600000 AND NOT (sku_code LIKE 'CNS%' OR sku_code LIKE 'OPM%' OR sku_code LIKE 'XYZ%') AND qty < 10000000) e WHERE NOT (week = '2024-W13' AND sku_code = 'BAK-12-104471-1' AND qty >= 3000000)) e LEFT JOIN (SELECT po_id, max(supplier) AS supplier FROM po_lines WHERE event_ms >= 1698969600000 GROUP BY po_id) p ON e.po_id = p.po_id
GROUP BY ALL) i
UNION ALL
SELECT site_code, week, '' AS supplier, sku_code, 'overkitting' AS source, left(sku_code, 3) AS sku_category,
       '' AS unit_id, '' AS po_id, waste_units FROM (SELECT o.site_code, o.week, r.sku_code,
       CAST(sum(CAST(r.picks AS BIGINT) * CASE r.size WHEN 2 THEN o.kits_2 WHEN 3 THEN o.kits_3 WHEN 4 THEN o.kits_4 END) AS BIGINT) AS waste_units
FROM overproduction o LEFT JOIN (SELECT DISTINCT week, upper(region) AS region, slot, sku_code, size, picks, sku_name
FROM picklist WHERE week >= '2022-W01' AND region = 'cen' AND NOT contains(recipe_code, '-TM-')) r ON o.slot = r.slot AND o.week = r.week
GROUP BY o.site_code, o.week, r.sku_code) k) l
LEFT JOIN (SELECT DISTINCT sku_code, sku_name, packaging,
       CASE WHEN packaging LIKE 'Meal Kit%' THEN 'YES' ELSE 'NO' END AS in_meal_kit
FROM skus WHERE market = 'cen') c ON l.sku_code = c.sku_code
LEFT JOIN (SELECT sku_code, sku_id, site_code, week, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp GROUP BY sku_code, sku_id, site_code, week) t1 ON l.sku_code = t1.sku_code AND l.site_code = t1.site_code AND l.week = t1.week
LEFT JOIN (SELECT sku_code, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp WHERE week >= '2021-W01' GROUP BY sku_code) t2 ON l.sku_code = t2.sku_code
LEFT JOIN (SELECT sku_code, unit_price AS price FROM (
  SELECT sku_code, unit_price,
         row_number() OVER (PARTITION BY sku_code ORDER BY event_ms DESC, unit_price DESC NULLS LAST) AS rn
  FROM po_lines
  WHERE week >= '2017-W01' AND site_label IN ('Ashby Vale', 'Brenmoor') AND quantity <> 0 AND total_price > 0.0001
) r WHERE rn = 1) t3 ON l.sku_code = t3.sku_code
LEFT JOIN (SELECT p.week, s.sku_code, avg(p.price) AS price
FROM sku_prices p JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'list' AND s.market = 'cen'
GROUP BY p.week, s.sku_code) t4 ON l.sku_code = t4.sku_code AND l.week = t4.week
LEFT JOIN (SELECT (isoyear((d) + 2) || '-W' || lpad(CAST(week((d) + 2) AS VARCHAR), 2, '0')) AS week, month(d) AS month, quarter(d) AS quarter, year(d) AS year
FROM (SELECT CAST(DATE '2014-01-02' + CAST(i AS INTEGER) AS DATE) AS d FROM range(0, 6000) t(i)) days
WHERE isodow(d) = 4) cal ON l.week = cal.week
WHERE l.waste_units > 0 AND (l.source <> 'overkitting' OR c.in_meal_kit = 'YES')
)
, wwc AS (SELECT site_code, week, source, CAST(sum(waste_units * price) AS DOUBLE) AS total_cost FROM pw WHERE year = 2024 GROUP BY site_code, week, source),
weekly AS (SELECT site_code, week, sum(total_cost) AS weekly_cost FROM wwc GROUP BY site_code, week),
sat AS (SELECT (isoyear((d) + 2) || '-W' || lpad(CAST(week((d) + 2) AS VARCHAR), 2, '0')) AS week, d AS saturday
        FROM (SELECT CAST(DATE '2014-01-04' + CAST(i * 7 AS INTEGER) AS DATE) AS d FROM range(0, 900) t(i)) x)
SELECT w.site_code, w.week, w.weekly_cost,
       sum(w.weekly_cost) OVER (PARTITION BY w.site_code ORDER BY s.saturday
                                RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS cost_4w
FROM weekly w JOIN sat s ON w.week = s.week
