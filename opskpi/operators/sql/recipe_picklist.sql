SELECT DISTINCT week, upper(region) AS region, slot, sku_code, size, picks, sku_name
FROM picklist WHERE week >= '2022-W01' AND region = 'cen' AND NOT contains(recipe_code, '-TM-')
