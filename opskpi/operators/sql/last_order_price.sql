SELECT sku_code, unit_price AS price FROM (
  SELECT sku_code, unit_price,
         row_number() OVER (PARTITION BY sku_code ORDER BY event_ms DESC, unit_price DESC NULLS LAST) AS rn
  FROM po_lines
  WHERE week >= '2017-W01' AND site_label IN ('Ashby Vale', 'Brenmoor') AND quantity <> 0 AND total_price > 0.0001
) r WHERE rn = 1
