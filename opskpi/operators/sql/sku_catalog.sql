SELECT DISTINCT sku_code, sku_name, packaging,
       CASE WHEN packaging LIKE 'Meal Kit%' THEN 'YES' ELSE 'NO' END AS in_meal_kit
FROM skus WHERE market = 'cen'
