WITH o AS (
  SELECT DISTINCT CASE WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'hollin cross, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' END AS site, opening_id, open_date, closed_date
  FROM openings
  WHERE lower(rtrim(job_status)) IN ('open', 'closed') AND lower(rtrim(opening_status)) <> 'open' AND closed_date >= open_date
), r AS (
  SELECT site, year(closed_date) AS year, quarter(closed_date) AS quarter, closed_date - open_date AS days,
         row_number() OVER (PARTITION BY site, year(closed_date), quarter(closed_date) ORDER BY closed_date - open_date) AS k,
         count(*) OVER (PARTITION BY site, year(closed_date), quarter(closed_date)) AS n
  FROM o WHERE site IS NOT NULL
)
SELECT site, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, count(*) AS filled,
       CAST(min(days) FILTER (WHERE k * 2 >= n) AS INTEGER) AS median_days,
       CAST(min(days) FILTER (WHERE k * 10 >= n * 9) AS INTEGER) AS p90_days
FROM r GROUP BY site, year, quarter
