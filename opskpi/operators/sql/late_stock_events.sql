SELECT site_code, (isoyear(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) || '-W' || lpad(CAST(week(((DATE '1970-01-01' + CAST(floor((event_ms) / 86400000.0) AS INTEGER))) + 2) AS VARCHAR), 2, '0')) AS week, count(*) AS events,
       count(*) FILTER (WHERE received_ms - event_ms > 86400000) AS late_events,
       max(received_ms - event_ms) AS max_delay_ms
FROM stock_events WHERE event_ms IS NOT NULL GROUP BY 1, 2
