SELECT site_code, sku_code, unit_id, po_id, qty, event_class, reason, event_ms, received_ms,
       (DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER)) AS event_date, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week,
       CASE WHEN site_code IS NULL THEN 'site_code' WHEN sku_code IS NULL THEN 'sku_code'
            WHEN event_class IS NULL THEN 'event_class' WHEN qty IS NULL THEN 'qty' ELSE 'event_ms' END AS invalid_column
FROM stock_events
WHERE site_code IS NULL OR sku_code IS NULL OR event_class IS NULL OR qty IS NULL OR event_ms IS NULL
