WITH base AS (
  SELECT DISTINCT CASE WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'hollin cross, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' END AS site, opening_id, open_date, closed_date
  FROM openings WHERE lower(rtrim(job_status)) IN ('open', 'closed') AND open_date IS NOT NULL
), sites AS (SELECT DISTINCT site FROM base WHERE site IS NOT NULL),
fridays AS (
  SELECT CAST(DATE '2023-05-27' + CAST(i * 7 + 6 AS INTEGER) AS DATE) AS friday
  FROM range(0, 83) t(i)
)
SELECT s.site, (isoyear((f.friday) + 2) || '-W' || lpad(CAST(week((f.friday) + 2) AS VARCHAR), 2, '0')) AS week,
       CAST(count(DISTINCT b.opening_id) AS BIGINT) AS open_positions
FROM sites s CROSS JOIN fridays f
LEFT JOIN base b ON b.site = s.site AND b.open_date <= f.friday AND (b.closed_date IS NULL OR b.closed_date > f.friday)
GROUP BY s.site, f.friday
