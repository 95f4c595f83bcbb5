-- First day each SKU sold more than 5 units.
SELECT sku, min(day) AS first_date
FROM sku_sales
WHERE day IS NOT NULL AND qty > 5
GROUP BY sku
