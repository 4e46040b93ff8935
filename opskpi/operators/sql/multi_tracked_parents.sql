SELECT parent_box_id, count(*) AS records, count(DISTINCT site_code) AS site_codes
FROM box_tracking GROUP BY parent_box_id HAVING count(*) >= 2
