WITH l AS (SELECT * FROM shipments WHERE country IN ('KX', 'KY') AND week BETWEEN '2023-W44' AND '2024-W52'),
tracked AS (SELECT DISTINCT l.box_id FROM l JOIN box_tracking t ON l.parent_box_id = t.parent_box_id AND t.site_code IS NOT NULL)
SELECT week, count(DISTINCT box_id) AS boxes, count(DISTINCT CASE WHEN is_mealbox THEN box_id END) AS meal_boxes
FROM l WHERE box_id NOT IN (SELECT box_id FROM tracked) GROUP BY week
