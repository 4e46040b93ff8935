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
)
SELECT site, week, 'worked_mpb' AS measure, worked_mpb AS value, worked_mpb_target AS target, worked_mpb > worked_mpb_target AS missed FROM k
UNION ALL
SELECT site, week, 'support_mpb' AS measure, support_mpb AS value, support_mpb_target AS target, support_mpb > support_mpb_target AS missed FROM k
UNION ALL
SELECT site, week, 'production_mpb' AS measure, production_mpb AS value, production_mpb_target AS target, production_mpb > production_mpb_target AS missed FROM k
UNION ALL
SELECT site, week, 'production_error_rate' AS measure, production_error_rate AS value, production_error_rate_target AS target, production_error_rate > production_error_rate_target AS missed FROM k
UNION ALL
SELECT site, week, 'assembly_error_rate' AS measure, assembly_error_rate AS value, assembly_error_rate_target AS target, assembly_error_rate > assembly_error_rate_target AS missed FROM k
UNION ALL
SELECT site, week, 'kitting_error_rate' AS measure, kitting_error_rate AS value, kitting_error_rate_target AS target, kitting_error_rate > kitting_error_rate_target AS missed FROM k
