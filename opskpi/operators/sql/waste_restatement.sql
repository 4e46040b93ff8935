WITH e AS (
  SELECT upper(site_code) AS site_code, qty, received_ms, (DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER)) AS day,
         isoyear((DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER)) + 2) || '-W' || lpad(CAST(week((DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER)) + 2) AS VARCHAR), 2, '0') AS week
  FROM stock_events
  WHERE event_class = 'STOCK_DELETE' AND site_code IN ('av', 'br') AND upper(reason) IN ('DIS', 'DON', 'RES')
    AND event_ms >= 1698969600000 AND left(sku_code, 3) NOT IN ('CNS', 'OPM', 'XYZ') AND qty < 10000000
    AND NOT (week = '2024-W13' AND sku_code = 'BAK-12-104471-1' AND qty >= 3000000)
), c AS (
  -- Days since the week's Saturday: Saturday 0 to Friday 6.
  SELECT *, (received_ms - epoch_ms(day - CAST((isodow(day) + 1) % 7 AS INTEGER) + 7)) / 86400000.0 AS days_late FROM e
)
SELECT site_code, week, CAST(coalesce(sum(qty) FILTER (WHERE days_late < 0), 0) AS BIGINT) AS units_at_close,
       CAST(coalesce(sum(qty) FILTER (WHERE days_late < 7), 0) AS BIGINT) AS units_after_1w,
       CAST(coalesce(sum(qty) FILTER (WHERE days_late < 14), 0) AS BIGINT) AS units_after_2w,
       CAST(sum(qty) AS BIGINT) AS units_final,
       (sum(qty) - coalesce(sum(qty) FILTER (WHERE days_late < 0), 0)) / CAST(nullif(sum(qty), 0) AS DOUBLE) AS restated_share
FROM c GROUP BY site_code, week
