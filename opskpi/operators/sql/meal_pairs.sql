WITH meals AS (
    SELECT DISTINCT week, parent_box_id, trim(unnest(string_split(meals, ' '))) AS meal
    FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'),
named AS (SELECT * FROM meals WHERE meal <> '')
SELECT a.week, a.meal AS meal_a, b.meal AS meal_b, count(*) AS boxes,
       count(*) / CAST((SELECT count(DISTINCT parent_box_id) FROM named n WHERE n.week = a.week AND n.meal IN (a.meal, b.meal)) AS DOUBLE) AS share
FROM named a JOIN named b ON a.week = b.week AND a.parent_box_id = b.parent_box_id AND a.meal < b.meal
GROUP BY a.week, a.meal, b.meal
