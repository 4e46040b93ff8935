SELECT po_id, count(DISTINCT supplier) AS variants, max(supplier) AS chosen
FROM po_lines WHERE supplier IS NOT NULL
GROUP BY po_id HAVING count(DISTINCT supplier) >= 2
