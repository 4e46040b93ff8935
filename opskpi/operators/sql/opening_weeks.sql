SELECT site, job_id, opening_id, opening_status,
       CASE WHEN lower(rtrim(opening_status)) = 'open' THEN (isoyear((open_date) + 2) || '-W' || lpad(CAST(week((open_date) + 2) AS VARCHAR), 2, '0'))
            WHEN opening_status IS NOT NULL THEN (isoyear((closed_date) + 2) || '-W' || lpad(CAST(week((closed_date) + 2) AS VARCHAR), 2, '0')) END AS week
FROM (SELECT *, CASE WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'hollin cross, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' END AS site FROM openings WHERE lower(rtrim(job_status)) IN ('open', 'closed')) o
WHERE site = 'Ashby Vale'
