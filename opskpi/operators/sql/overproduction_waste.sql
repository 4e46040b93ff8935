SELECT o.site_code, o.week, r.sku_code,
       CAST(sum(CAST(r.picks AS BIGINT) * CASE r.size WHEN 2 THEN o.kits_2 WHEN 3 THEN o.kits_3 WHEN 4 THEN o.kits_4 END) AS BIGINT) AS waste_units
FROM overproduction o LEFT JOIN (SELECT DISTINCT week, upper(region) AS region, slot, sku_code, size, picks, sku_name
FROM picklist WHERE week >= '2022-W01' AND region = 'cen' AND NOT contains(recipe_code, '-TM-')) r ON o.slot = r.slot AND o.week = r.week
GROUP BY o.site_code, o.week, r.sku_code
