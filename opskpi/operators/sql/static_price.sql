SELECT p.week, s.sku_code, avg(p.price) AS price
FROM sku_prices p JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'list' AND s.market = 'cen'
GROUP BY p.week, s.sku_code
