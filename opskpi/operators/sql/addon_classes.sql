SELECT week, addon, CASE WHEN length(addon) = 3 THEN addon END AS mealkit_addon,
       CASE WHEN length(addon) = 4 THEN addon END AS market_addon
FROM (SELECT DISTINCT week, addon FROM (SELECT week, trim(t) AS addon FROM (
  SELECT week, unnest(string_split(addons, '-')) AS t
  FROM box_tracking WHERE site_code = 'AV' AND week >= '2024-W01'
) x) a) d
