SELECT sku_code, count(DISTINCT sku_id) AS ids, count(DISTINCT sku_name) AS names
FROM skus WHERE market = 'cen' GROUP BY sku_code
HAVING count(DISTINCT sku_id) > 1 OR count(DISTINCT sku_name) > 1
