SELECT week, bag_size, trim(t) AS recipe, lane FROM (
  SELECT week, bag_size, lane, unnest(string_split(meals, ' ')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x
