SELECT sku_code, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp WHERE week >= '2021-W01' GROUP BY sku_code
