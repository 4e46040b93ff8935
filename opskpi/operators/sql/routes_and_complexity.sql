SELECT 'Ashby Vale' AS site, r.week, count(DISTINCT r.lane) AS routes,
       count(DISTINCT r.bag_size || r.recipe) + count(DISTINCT a.mealkit_addon) + count(DISTINCT a.market_addon) AS product_complexity
FROM (SELECT week, bag_size, trim(t) AS recipe, lane FROM (
  SELECT week, bag_size, lane, unnest(string_split(meals, ' ')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x) r LEFT JOIN (SELECT week, addon, CASE WHEN length(addon) = 3 THEN addon END AS mealkit_addon,
       CASE WHEN length(addon) = 4 THEN addon END AS market_addon
FROM (SELECT DISTINCT week, addon FROM (SELECT week, trim(t) AS addon FROM (
  SELECT week, unnest(string_split(addons, '-')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x) a) d) a ON r.week = a.week
GROUP BY r.week
