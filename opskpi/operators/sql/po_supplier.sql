SELECT po_id, max(supplier) AS supplier FROM po_lines WHERE event_ms >= 1698969600000 GROUP BY po_id
