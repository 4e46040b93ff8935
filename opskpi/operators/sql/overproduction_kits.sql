SELECT upper(site_code) AS site_code, week, CAST(sum(kits_2) AS BIGINT) AS kits_2,
       CAST(sum(kits_3) AS BIGINT) AS kits_3, CAST(sum(kits_4) AS BIGINT) AS kits_4, count(DISTINCT slot) AS slots
FROM overproduction GROUP BY upper(site_code), week
