WITH l AS (SELECT DISTINCT site_code, week, source, sku_code FROM (SELECT site_code, week, supplier, sku_code, source, sku_category, unit_id, po_id, waste_units FROM (SELECT upper(e.site_code) AS site_code, e.week, CASE WHEN p.supplier IS NULL THEN 'Unmapped' WHEN upper(p.supplier) LIKE '% AV' OR upper(p.supplier) LIKE '% BR' THEN left(p.supplier, length(p.supplier) - 3) ELSE p.supplier END AS supplier, e.sku_code,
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
GROUP BY o.site_code, o.week, r.sku_code) k) x
           WHERE waste_units > 0 AND sku_code IS NOT NULL),
t AS (
  SELECT l.*, CASE
    WHEN EXISTS (SELECT 1 FROM (SELECT sku_code, sku_id, site_code, week, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp GROUP BY sku_code, sku_id, site_code, week) a WHERE a.sku_code = l.sku_code AND a.site_code = l.site_code AND a.week = l.week AND a.price IS NOT NULL) THEN 1
    WHEN EXISTS (SELECT 1 FROM (SELECT sku_code, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp WHERE week >= '2021-W01' GROUP BY sku_code) b WHERE b.sku_code = l.sku_code AND b.price IS NOT NULL) THEN 2
    WHEN EXISTS (SELECT 1 FROM (SELECT sku_code, unit_price AS price FROM (
  SELECT sku_code, unit_price,
         row_number() OVER (PARTITION BY sku_code ORDER BY event_ms DESC, unit_price DESC NULLS LAST) AS rn
  FROM po_lines
  WHERE week >= '2017-W01' AND site_label IN ('Ashby Vale', 'Brenmoor') AND quantity <> 0 AND total_price > 0.0001
) r WHERE rn = 1) c WHERE c.sku_code = l.sku_code AND c.price IS NOT NULL) THEN 3
    WHEN EXISTS (SELECT 1 FROM (SELECT p.week, s.sku_code, avg(p.price) AS price
FROM sku_prices p JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'list' AND s.market = 'cen'
GROUP BY p.week, s.sku_code) d WHERE d.sku_code = l.sku_code AND d.week = l.week AND d.price IS NOT NULL) THEN 4
    ELSE 0 END AS tier
  FROM l
)
SELECT site_code, week, source, CAST(tier AS INTEGER) AS tier, count(*) AS skus FROM t GROUP BY site_code, week, source, tier
