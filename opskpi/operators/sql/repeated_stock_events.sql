SELECT site_code, count(*) AS distinct_rows, count(*) FILTER (WHERE n >= 2) AS repeated_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT site_code, sku_code, unit_id, po_id, qty, event_class, reason, event_ms, received_ms, count(*) AS n
      FROM stock_events GROUP BY ALL) g
GROUP BY site_code
