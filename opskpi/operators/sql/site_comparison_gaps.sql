WITH k AS (
SELECT site, week,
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
GROUP BY site, week
),
a AS (SELECT * FROM k WHERE site = 'Ashby Vale' AND week IS NOT NULL),
b AS (SELECT * FROM k WHERE site = 'Brenmoor' AND week IS NOT NULL)
SELECT a.week, 'worked_mpb' AS measure, a.worked_mpb AS value_a, b.worked_mpb AS value_b, a.worked_mpb - b.worked_mpb AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'support_mpb' AS measure, a.support_mpb AS value_a, b.support_mpb AS value_b, a.support_mpb - b.support_mpb AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'production_mpb' AS measure, a.production_mpb AS value_a, b.production_mpb AS value_b, a.production_mpb - b.production_mpb AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'production_error_rate' AS measure, a.production_error_rate AS value_a, b.production_error_rate AS value_b, a.production_error_rate - b.production_error_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'assembly_error_rate' AS measure, a.assembly_error_rate AS value_a, b.assembly_error_rate AS value_b, a.assembly_error_rate - b.assembly_error_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'kitting_error_rate' AS measure, a.kitting_error_rate AS value_a, b.kitting_error_rate AS value_b, a.kitting_error_rate - b.kitting_error_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'rolled_boxes' AS measure, a.rolled_boxes AS value_a, b.rolled_boxes AS value_b, a.rolled_boxes - b.rolled_boxes AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'absence_rate' AS measure, a.absence_rate AS value_a, b.absence_rate AS value_b, a.absence_rate - b.absence_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'agency_fill_rate' AS measure, a.agency_fill_rate AS value_a, b.agency_fill_rate AS value_b, a.agency_fill_rate - b.agency_fill_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'boxes_shipped' AS measure, a.boxes_shipped AS value_a, b.boxes_shipped AS value_b, a.boxes_shipped - b.boxes_shipped AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'boxes_produced' AS measure, a.boxes_produced AS value_a, b.boxes_produced AS value_b, a.boxes_produced - b.boxes_produced AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'overproduction_rate' AS measure, a.overproduction_rate AS value_a, b.overproduction_rate AS value_b, a.overproduction_rate - b.overproduction_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'staff_attrition_rate' AS measure, a.staff_attrition_rate AS value_a, b.staff_attrition_rate AS value_b, a.staff_attrition_rate - b.staff_attrition_rate AS gap FROM a JOIN b ON a.week = b.week
UNION ALL
SELECT a.week, 'agency_attrition_rate' AS measure, a.agency_attrition_rate AS value_a, b.agency_attrition_rate AS value_b, a.agency_attrition_rate - b.agency_attrition_rate AS gap FROM a JOIN b ON a.week = b.week
