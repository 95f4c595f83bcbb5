-- Revenue and distinct buying orders per zone and UTC hour, each line_id once.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT zone, date_trunc('hour', ts) AS hr,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS buyers
FROM l GROUP BY zone, date_trunc('hour', ts)
