SELECT site_code, sku_code, unit_id, po_id, qty, event_class, reason, event_ms, min(received_ms) AS received_ms
FROM stock_events GROUP BY ALL
