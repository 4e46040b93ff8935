SELECT site, week,
       CAST(1 - sum(numerator) FILTER (WHERE metric_id = 114) / NULLIF(sum(numerator) FILTER (WHERE metric_id = 111), 0) AS DOUBLE) AS absence_rate
FROM (SELECT * FROM metric_facts WHERE year >= 2024 AND site IN ('Ashby Vale', 'Brenmoor') AND metric IN ('Labour | Worked | Hours', 'Labour | Worked | Support | Hours', 'Labour | Worked | Production | Hours', 'Quality | Production | Error Rate [W-1]', 'Quality | Assembly | Error Rate [W-1]', 'Quality | Kitting | Error Rate [W-1]', 'Quality | Rolled Box | Error Rate [W-1]', 'Labour Order Filled | Staff', 'Labour Order Placed | Staff', 'Labour Order Filled  | Agency', 'Labour Order Placed  | Agency', 'Boxes Produced', 'Meal Kit Overproduction', 'Leavers Voluntary | Staff', 'Leavers Involuntary | Staff', 'Headcount Active | Staff', 'Leavers Voluntary  | Agency', 'Leavers Involuntary  | Agency', 'Headcount Active  | Agency')) a
GROUP BY site, week
