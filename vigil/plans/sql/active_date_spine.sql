-- Every day from each active SKU's start to 2024-07-01.
WITH s AS (SELECT sku, min(day) AS first_date FROM sku_sales
           WHERE day IS NOT NULL AND qty > 5 GROUP BY sku)
SELECT sku, CAST(d AS DATE) AS day
FROM s, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS g(d)
WHERE first_date <= DATE '2024-07-01'
