WITH k AS (SELECT site, week,
       CAST(sum(60.0 * numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 129) AS DOUBLE) AS worked_mpb,
       CAST(sum(60.0 * numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 130) AS DOUBLE) AS support_mpb,
       CAST(sum(60.0 * numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 131) AS DOUBLE) AS production_mpb,
       CAST(sum(numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 50) AS DOUBLE) AS production_error_rate,
       CAST(sum(numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 9) AS DOUBLE) AS assembly_error_rate,
       CAST(sum(numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 8) AS DOUBLE) AS kitting_error_rate,
       CAST(sum(numerator) FILTER (WHERE metric_id = 14) AS DOUBLE) AS rolled_boxes,
       CAST(1 - sum(numerator) FILTER (WHERE metric_id = 114) / NULLIF(sum(numerator) FILTER (WHERE metric_id = 111), 0) AS DOUBLE) AS absence_rate,
       CAST(sum(numerator) FILTER (WHERE metric = 'Labour Order Filled  | Agency') / NULLIF(sum(numerator) FILTER (WHERE metric = 'Labour Order Placed  | Agency'), 0) AS DOUBLE) AS agency_fill_rate,
       CAST(sum(denominator) FILTER (WHERE metric_id = 50) AS DOUBLE) AS boxes_shipped,
       CAST(sum(numerator) FILTER (WHERE metric_id = 56) AS DOUBLE) AS boxes_produced,
       CAST(sum(numerator / NULLIF(denominator, 0)) FILTER (WHERE metric_id = 3) AS DOUBLE) AS overproduction_rate,
       CAST((coalesce(sum(numerator) FILTER (WHERE metric = 'Leavers Voluntary | Staff'), 0) + coalesce(sum(numerator) FILTER (WHERE metric = 'Leavers Involuntary | Staff'), 0)) / NULLIF(coalesce(sum(numerator) FILTER (WHERE metric = 'Headcount Active | Staff'), 0), 0) AS DOUBLE) AS staff_attrition_rate,
       CAST((coalesce(sum(numerator) FILTER (WHERE metric = 'Leavers Voluntary  | Agency'), 0) + coalesce(sum(numerator) FILTER (WHERE metric = 'Leavers Involuntary  | Agency'), 0)) / NULLIF(coalesce(sum(numerator) FILTER (WHERE metric = 'Headcount Active  | Agency'), 0), 0) AS DOUBLE) AS agency_attrition_rate,
       CAST(sum(target) FILTER (WHERE metric_id = 129) AS DOUBLE) AS worked_mpb_target,
       CAST(sum(target) FILTER (WHERE metric_id = 130) AS DOUBLE) AS support_mpb_target,
       CAST(sum(target) FILTER (WHERE metric_id = 131) AS DOUBLE) AS production_mpb_target,
       CAST(sum(target) FILTER (WHERE metric_id = 50) AS DOUBLE) AS production_error_rate_target,
       CAST(sum(target) FILTER (WHERE metric_id = 9) AS DOUBLE) AS assembly_error_rate_target,
       CAST(sum(target) FILTER (WHERE metric_id = 8) AS DOUBLE) AS kitting_error_rate_target
FROM (SELECT * FROM metric_facts WHERE year >= 2024 AND site IN ('Ashby Vale', 'Brenmoor') AND metric IN ('Labour | Worked | Hours', 'Labour | Worked | Support | Hours', 'Labour | Worked | Production | Hours', 'Quality | Production | Error Rate [W-1]', 'Quality | Assembly | Error Rate [W-1]', 'Quality | Kitting | Error Rate [W-1]', 'Quality | Rolled Box | Error Rate [W-1]', 'Labour Order Filled | Staff', 'Labour Order Placed | Staff', 'Labour Order Filled  | Agency', 'Labour Order Placed  | Agency', 'Boxes Produced', 'Meal Kit Overproduction', 'Leavers Voluntary | Staff', 'Leavers Involuntary | Staff', 'Headcount Active | Staff', 'Leavers Voluntary  | Agency', 'Leavers Involuntary  | Agency', 'Headcount Active  | Agency')) a
GROUP BY site, week),
wr AS (WITH pw AS (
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
  ), wwc AS (SELECT site_code, week, source, CAST(sum(waste_units * price) AS DOUBLE) AS total_cost FROM pw WHERE year = 2024 GROUP BY site_code, week, source),
  sr AS (SELECT week, CASE WHEN site_code = 'AX' THEN 'AV' WHEN site_code IS NULL THEN 'BR' ELSE site_code END AS site_code,
         CAST(sum(mealbox) AS BIGINT) AS boxes, CAST(sum(retail_value) AS DECIMAL(38, 2)) AS revenue,
         CAST(sum(retail_value_incl_shipping) AS DECIMAL(38, 2)) AS revenue_incl_shipping
  FROM (SELECT s.week, s.box_id, CASE WHEN s.is_mealbox THEN 1 ELSE 0 END AS mealbox, t.site_code,
         CAST(sum(s.retail_price) AS DECIMAL(28, 2)) AS retail_value,
         CAST(sum(s.retail_price + s.shipping_fee) AS DECIMAL(29, 2)) AS retail_value_incl_shipping
  FROM (SELECT * FROM shipments WHERE country IN ('KX', 'KY') AND week BETWEEN '2023-W44' AND '2024-W52') s LEFT JOIN box_tracking t ON s.parent_box_id = t.parent_box_id
  GROUP BY 1, 2, 3, 4) b GROUP BY 1, 2)
  SELECT CASE w.site_code WHEN 'AV' THEN 'Ashby Vale' WHEN 'BR' THEN 'Brenmoor' END AS site, w.week,
         sum(w.total_cost / NULLIF(CAST(r.revenue AS DOUBLE), 0)) AS waste_revenue_share,
         max(w.total_cost / NULLIF(CAST(r.boxes AS DOUBLE), 0)) FILTER (WHERE w.source = 'overkitting') AS overproduction_cost_per_box,
         max(w.total_cost / NULLIF(CAST(r.boxes AS DOUBLE), 0)) FILTER (WHERE w.source = 'Inventory') AS stock_waste_cost_per_box,
         sum(w.total_cost / NULLIF(CAST(r.boxes AS DOUBLE), 0)) AS waste_cost_per_box
  FROM wwc w JOIN sr r ON w.site_code = r.site_code AND w.week = r.week
  WHERE w.week >= '2023-W01' AND r.week >= '2023-W01'
  GROUP BY 1, 2),
cpb AS (SELECT CASE WHEN country_group = 'NORTH' THEN 'Fjordby'
     WHEN country = 'KQ' THEN 'Auckmere'
     WHEN country = 'UQ' THEN CASE WHEN site_raw = 'GRV' THEN 'Greyfield' ELSE 'UQ-undefined' END
     WHEN site_raw IN ('KX', 'KY', 'KY-unknown') THEN 'Brenmoor'
     ELSE site_raw END AS site, week,
       CAST(sum(cost) AS DOUBLE) / NULLIF(CAST(sum(boxes) AS DOUBLE), 0) AS pack_cost_per_box
FROM pack_costs
WHERE cluster = 'GLOBAL' AND week >= '2023-W01' AND site_raw NOT IN ('TEST WA', 'KX-unknown', 'Derrow', 'UQ-undefined')
GROUP BY 1, 2),
ta AS (SELECT site, week, avg(boxes) AS boxes_per_hour FROM (SELECT site, CAST(minute_at AS DATE) AS date, week, CAST(hour(minute_at) AS INTEGER) AS hour,
       CAST(sum(boxes) AS BIGINT) AS boxes
FROM line_minutes
WHERE minute_at >= TIMESTAMP '2024-01-01 00:00:00' AND minute_at < TIMESTAMP '2025-01-01 00:00:00'
  AND hour(minute_at) NOT IN (0, 1, 2, 22, 23)
GROUP BY 1, 2, 3, 4) h WHERE week >= '2024-W01' AND site = 'Ashby Vale' GROUP BY site, week),
tb AS (SELECT site, week, throughput AS reported_throughput FROM throughput_summary WHERE site = 'Brenmoor' AND week >= '2024-W01'),
rc AS (SELECT 'Ashby Vale' AS site, r.week, count(DISTINCT r.lane) AS routes,
       count(DISTINCT r.bag_size || r.recipe) + count(DISTINCT a.mealkit_addon) + count(DISTINCT a.market_addon) AS product_complexity
FROM (SELECT week, bag_size, trim(t) AS recipe, lane FROM (
  SELECT week, bag_size, lane, unnest(string_split(meals, ' ')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x) r LEFT JOIN (SELECT week, addon, CASE WHEN length(addon) = 3 THEN addon END AS mealkit_addon,
       CASE WHEN length(addon) = 4 THEN addon END AS market_addon
FROM (SELECT DISTINCT week, addon FROM (SELECT week, trim(t) AS addon FROM (
  SELECT week, unnest(string_split(addons, '-')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x) a) d) a ON r.week = a.week
GROUP BY r.week)
SELECT k.site, k.week, k.worked_mpb, k.support_mpb, k.production_mpb, k.production_error_rate, k.assembly_error_rate, k.kitting_error_rate, k.rolled_boxes, k.absence_rate, k.agency_fill_rate, k.boxes_shipped, k.boxes_produced, k.overproduction_rate, k.staff_attrition_rate, k.agency_attrition_rate, k.worked_mpb_target, k.support_mpb_target, k.production_mpb_target, k.production_error_rate_target, k.assembly_error_rate_target, k.kitting_error_rate_target,
       wr.waste_revenue_share, wr.overproduction_cost_per_box, wr.stock_waste_cost_per_box, wr.waste_cost_per_box,
       cpb.pack_cost_per_box, ta.boxes_per_hour, tb.reported_throughput, rc.routes, rc.product_complexity
FROM k
LEFT JOIN wr ON k.site = wr.site AND k.week = wr.week
LEFT JOIN cpb ON k.site = cpb.site AND k.week = cpb.week
LEFT JOIN ta ON k.site = ta.site AND k.week = ta.week
LEFT JOIN tb ON k.site = tb.site AND k.week = tb.week
LEFT JOIN rc ON k.site = rc.site AND k.week = rc.week
ORDER BY k.site, k.week NULLS FIRST
