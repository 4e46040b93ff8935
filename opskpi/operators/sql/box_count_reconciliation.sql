WITH facts AS (
    SELECT DISTINCT site, week FROM metric_facts WHERE year >= 2024 AND metric IN (
        'Labour | Worked | Hours', 'Labour | Worked | Support | Hours', 'Labour | Worked | Production | Hours',
        'Quality | Production | Error Rate [W-1]', 'Quality | Assembly | Error Rate [W-1]', 'Quality | Kitting | Error Rate [W-1]',
        'Quality | Rolled Box | Error Rate [W-1]', 'Labour Order Filled | Staff', 'Labour Order Placed | Staff',
        'Labour Order Filled  | Agency', 'Labour Order Placed  | Agency', 'Boxes Produced', 'Meal Kit Overproduction',
        'Leavers Voluntary | Staff', 'Leavers Involuntary | Staff', 'Headcount Active | Staff', 'Leavers Voluntary  | Agency',
        'Leavers Involuntary  | Agency', 'Headcount Active  | Agency')),
stock AS (SELECT site, week, sum(boxes) AS n FROM line_minutes GROUP BY 1, 2),
revenue AS (
    SELECT CASE WHEN site_code IN ('AV', 'AX') THEN 'Ashby Vale' WHEN coalesce(site_code, 'BR') = 'BR' THEN 'Brenmoor' END AS site,
           week, sum(meal) AS n
    FROM (SELECT DISTINCT s.week, s.box_id, coalesce(s.is_mealbox, false)::INT AS meal, t.site_code
          FROM shipments s LEFT JOIN box_tracking t USING (parent_box_id)
          WHERE s.country IN ('KX', 'KY') AND s.week BETWEEN '2023-W44' AND '2024-W52') GROUP BY 1, 2),
costs AS (
    SELECT CASE WHEN country_group = 'NORTH' THEN 'Fjordby' WHEN country IN ('KQ', 'UQ') THEN 'elsewhere'
                WHEN site_raw IN ('KX', 'KY', 'KY-unknown') THEN 'Brenmoor' ELSE site_raw END AS site, week, sum(boxes) AS n
    FROM pack_costs WHERE cluster = 'GLOBAL' AND week >= '2023-W01' AND site_raw NOT IN ('TEST WA', 'KX-unknown', 'Derrow', 'UQ-undefined')
    GROUP BY 1, 2),
keys AS (SELECT site, week FROM facts UNION SELECT site, week FROM stock UNION SELECT site, week FROM revenue UNION SELECT site, week FROM costs),
counts AS (
    SELECT site, week,
           (SELECT sum(denominator) FROM metric_facts m JOIN facts USING (site, week) WHERE m.site = k.site AND m.week = k.week
                AND metric_id = 50 AND year >= 2024 AND metric = 'Quality | Production | Error Rate [W-1]') AS kpi_shipped,
           (SELECT sum(numerator) FROM metric_facts m WHERE m.site = k.site AND m.week = k.week
                AND metric_id = 56 AND year >= 2024 AND metric = 'Boxes Produced') AS kpi_produced,
           (SELECT any_value(n)::BIGINT FROM revenue r WHERE r.site = k.site AND r.week = k.week) AS revenue_boxes,
           (SELECT any_value(n)::BIGINT FROM stock r WHERE r.site = k.site AND r.week = k.week) AS line_boxes,
           (SELECT any_value(n)::BIGINT FROM costs r WHERE r.site = k.site AND r.week = k.week) AS cost_boxes
    FROM keys k WHERE site IN ('Ashby Vale', 'Brenmoor') AND week BETWEEN '2024-W01' AND '2024-W52')
SELECT *, CASE WHEN len(list_filter([kpi_shipped, kpi_produced, revenue_boxes, line_boxes, cost_boxes], lambda x: x IS NOT NULL)) >= 2
    THEN (greatest(kpi_shipped, kpi_produced, revenue_boxes, line_boxes, cost_boxes)
          - least(kpi_shipped, kpi_produced, revenue_boxes, line_boxes, cost_boxes))
         / nullif(greatest(kpi_shipped, kpi_produced, revenue_boxes, line_boxes, cost_boxes), 0) END AS spread
FROM counts
