-- Zero-filled SKU sales from the first sale of every SKU that ever sold more than 5.
WITH s AS (SELECT sku, min(day) AS first_date FROM sku_sales GROUP BY sku
           HAVING max(CASE WHEN qty > 5 THEN 1 ELSE 0 END) = 1 AND min(day) IS NOT NULL),
spine AS (SELECT sku, CAST(d AS DATE) AS day
          FROM s, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS g(d)
          WHERE first_date <= DATE '2024-07-01')
SELECT t.note, spine.sku, coalesce(t.qty, 0) AS qty, spine.day
FROM spine LEFT JOIN sku_sales t ON t.sku = spine.sku AND t.day = spine.day
