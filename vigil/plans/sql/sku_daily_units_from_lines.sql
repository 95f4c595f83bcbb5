-- Units and lines per SKU and UTC day, each line_id once.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT sku, CAST(ts AS DATE) AS day, CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines
FROM l GROUP BY sku, CAST(ts AS DATE)
