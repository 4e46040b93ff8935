SELECT upper(e.site_code) AS site_code, e.week, CASE WHEN p.supplier IS NULL THEN 'Unmapped' WHEN upper(p.supplier) LIKE '% AV' OR upper(p.supplier) LIKE '% BR' THEN left(p.supplier, length(p.supplier) - 3) ELSE p.supplier END AS supplier, e.sku_code,
       'Inventory' AS source, left(e.sku_code, 3) AS sku_category, e.unit_id, e.po_id,
       CAST(sum(e.qty) AS BIGINT) AS waste_units
FROM (SELECT * FROM (SELECT *, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week FROM stock_events WHERE event_class = 'STOCK_DELETE' AND site_code IN ('av', 'br') AND upper(reason) IN ('DIS', 'DON', 'RES') AND event_ms >= 1698969600000 AND NOT (sku_code LIKE 'CNS%' OR sku_code LIKE 'OPM%' OR sku_code LIKE 'XYZ%') AND qty < 10000000) e WHERE NOT (week = '2024-W13' AND sku_code = 'BAK-12-104471-1' AND qty >= 3000000)) e LEFT JOIN (SELECT po_id, max(supplier) AS supplier FROM po_lines WHERE event_ms >= 1698969600000 GROUP BY po_id) p ON e.po_id = p.po_id
GROUP BY ALL
