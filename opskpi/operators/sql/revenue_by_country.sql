SELECT week, country, count(DISTINCT box_id) AS boxes,
       count(DISTINCT CASE WHEN is_mealbox THEN box_id END) AS meal_boxes,
       CAST(sum(retail_price) AS DECIMAL(28, 2)) AS revenue
FROM shipments WHERE week BETWEEN '2023-W44' AND '2024-W52' GROUP BY week, country
