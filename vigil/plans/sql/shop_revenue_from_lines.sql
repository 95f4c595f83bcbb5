-- Revenue, distinct orders and lines per shop and UTC day, each line_id once.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT shop_id, CAST(ts AS DATE) AS day,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM l GROUP BY shop_id, CAST(ts AS DATE)
