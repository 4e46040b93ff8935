SELECT week, trim(t) AS addon FROM (
  SELECT week, unnest(string_split(addons, '-')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x
