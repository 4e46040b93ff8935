SELECT s.week, s.box_id, CASE WHEN s.is_mealbox THEN 1 ELSE 0 END AS mealbox, t.site_code,
       CAST(sum(s.retail_price) AS DECIMAL(28, 2)) AS retail_value,
       CAST(sum(s.retail_price + s.shipping_fee) AS DECIMAL(29, 2)) AS retail_value_incl_shipping
FROM (SELECT * FROM shipments WHERE country IN ('KX', 'KY') AND week BETWEEN '2023-W44' AND '2024-W52') s LEFT JOIN box_tracking t ON s.parent_box_id = t.parent_box_id
GROUP BY 1, 2, 3, 4
