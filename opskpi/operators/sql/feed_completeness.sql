WITH weeks AS (
    SELECT strftime(d, '%G-W%V') AS week, d FROM (SELECT unnest(generate_series(DATE '2023-05-29', DATE '2024-12-23', INTERVAL 7 DAY)) AS d)),
delivered AS (
    SELECT 'metric_facts' AS feed, week FROM metric_facts UNION ALL SELECT 'po_lines', week FROM po_lines
    UNION ALL SELECT 'sku_prices', week FROM sku_prices UNION ALL SELECT 'picklist', week FROM picklist
    UNION ALL SELECT 'overproduction', week FROM overproduction UNION ALL SELECT 'shipments', week FROM shipments
    UNION ALL SELECT 'box_tracking', week FROM box_tracking UNION ALL SELECT 'line_minutes', week FROM line_minutes
    UNION ALL SELECT 'pack_costs', week FROM pack_costs UNION ALL SELECT 'throughput_summary', week FROM throughput_summary
    UNION ALL SELECT 'stock_events', strftime(CAST(make_timestamp(event_ms * 1000) AS DATE) + 2, '%G-W%V') FROM stock_events),
feeds AS (SELECT unnest(['metric_facts', 'po_lines', 'stock_events', 'sku_prices', 'picklist', 'overproduction', 'shipments',
                         'box_tracking', 'line_minutes', 'pack_costs', 'throughput_summary']) AS feed),
counted AS (SELECT f.feed, w.week, w.d, (SELECT count(*) FROM delivered x WHERE x.feed = f.feed AND x.week = w.week) AS n FROM feeds f, weeks w)
SELECT a.feed, a.week, a.n AS rows,
       CASE WHEN a.week > '2023-W25' THEN (SELECT avg(b.n) FROM counted b WHERE b.feed = a.feed AND b.d < a.d AND b.d >= a.d - INTERVAL 28 DAY) END AS usual_rows,
       a.n = 0 AS missing
FROM counted a
