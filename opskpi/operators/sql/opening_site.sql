SELECT subdivision, office, CASE WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ava' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'ashby vale, central' THEN 'Ashby Vale' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen brm' AND lower(rtrim(office)) = 'hollin cross, central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'central' THEN 'Brenmoor' WHEN lower(rtrim(subdivision)) = 'cen ops' AND lower(rtrim(office)) = 'brenmoor, central' THEN 'Brenmoor' END AS site
FROM (SELECT DISTINCT subdivision, office FROM openings) p
