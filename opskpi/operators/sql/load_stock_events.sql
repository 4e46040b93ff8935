SELECT site_code, sku_code, unit_id, po_id, qty, event_class, reason, event_ms, received_ms,
       (DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER)) AS event_date, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week
FROM stock_events
WHERE site_code IS NOT NULL AND sku_code IS NOT NULL AND event_class IS NOT NULL AND qty IS NOT NULL AND event_ms IS NOT NULL
