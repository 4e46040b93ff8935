SELECT supplier AS supplier_raw, CASE WHEN supplier IS NULL THEN 'Unmapped' WHEN upper(supplier) LIKE '% AV' OR upper(supplier) LIKE '% BR' THEN left(supplier, length(supplier) - 3) ELSE supplier END AS supplier_clean
FROM (SELECT DISTINCT supplier FROM po_lines) s
