-- SKU sales on or after the SKU's first day above 5 units.
WITH s AS (SELECT sku, min(day) AS first_date FROM sku_sales
           WHERE day IS NOT NULL AND qty > 5 GROUP BY sku)
SELECT t.sku, t.day, t.qty, t.note
FROM sku_sales t JOIN s ON t.sku = s.sku
WHERE t.day >= s.first_date
