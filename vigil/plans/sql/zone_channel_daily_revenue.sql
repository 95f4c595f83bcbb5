-- Revenue and lines per zone, channel and UTC day, each line_id once.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT zone, channel, CAST(ts AS DATE) AS day,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(*) AS lines
FROM l GROUP BY zone, channel, CAST(ts AS DATE)
