-- Zero-filled daily shop revenue from the first day above 1000 to 2024-07-01.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
d AS (SELECT shop_id, CAST(ts AS DATE) AS day,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
             count(DISTINCT order_id) AS orders, count(*) AS lines
      FROM l GROUP BY shop_id, CAST(ts AS DATE)),
s AS (SELECT shop_id, min(day) AS first_date FROM d WHERE revenue > 1000 GROUP BY shop_id),
spine AS (SELECT shop_id, CAST(g AS DATE) AS day
          FROM s, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS t(g)
          WHERE first_date <= DATE '2024-07-01')
SELECT d.orders, d.lines, spine.shop_id, coalesce(d.revenue, 0) AS revenue, spine.day
FROM spine LEFT JOIN d ON d.shop_id = spine.shop_id AND d.day = spine.day
