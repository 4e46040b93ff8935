SELECT p.site_label AS site,
       CASE WHEN supplier IS NULL THEN 'Unmapped'
            WHEN right(upper(supplier), 3) IN (' AV', ' BR') THEN left(supplier, length(supplier) - 3) ELSE supplier END AS supplier,
       count(*) AS order_lines, sum(total_price) AS paid, sum(quantity * a.price) AS at_agreed_price,
       sum(total_price) - sum(quantity * a.price) AS variance
FROM po_lines p JOIN (SELECT sku_code, CAST(sum(w * price) AS DOUBLE) / NULLIF(sum(CASE WHEN price IS NOT NULL THEN w END), 0) AS price FROM (SELECT p.*, CASE WHEN coalesce(len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)), 0) = 0 THEN 1
                     ELSE len(list_filter(s.supplier_ids, lambda x: x = p.supplier_id)) END AS w
FROM sku_prices p LEFT JOIN skus s ON p.sku_id = s.sku_id
WHERE p.price_type = 'split' AND p.market = 'cen') sp WHERE week >= '2021-W01' GROUP BY sku_code) a ON p.sku_code = a.sku_code
WHERE p.week >= '2017-W01' AND p.site_label IN ('Ashby Vale', 'Brenmoor') AND quantity <> 0 AND total_price > 0.0001
  AND a.price IS NOT NULL
GROUP BY ALL
