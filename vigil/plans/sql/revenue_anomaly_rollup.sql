-- Anomalous days of company, zone, channel and shop revenue, with the broadest level that moved the same way.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
a AS (SELECT zone, channel, shop_id, CAST(ts AS DATE) AS day, CAST(amount AS DECIMAL(18,2)) AS amount FROM l WHERE amount IS NOT NULL),
s AS (SELECT 'company' AS level, NULL AS zone, NULL AS channel, NULL AS shop_id, day, amount FROM a
      UNION ALL SELECT 'zone', zone, NULL, NULL, day, amount FROM a
      UNION ALL SELECT 'channel', zone, channel, NULL, day, amount FROM a
      UNION ALL SELECT 'shop', zone, channel, shop_id, day, amount FROM a),
y AS (SELECT {'level': level, 'zone': zone, 'channel': channel, 'shop_id': shop_id}::VARCHAR AS series, level, zone, channel, shop_id,
             day, CAST(sum(amount) AS DOUBLE) AS y FROM s GROUP BY ALL),
p AS (SELECT c.*, b.y AS x FROM y c JOIN y b ON b.series = c.series AND b.day = c.day - 1),
f AS (SELECT series, count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM p GROUP BY series),
e AS (SELECT p.*, intercept + slope * x AS expected, n FROM p JOIN f USING (series) WHERE n >= 8 AND slope IS NOT NULL),
d AS (SELECT series, sqrt(sum(pow(y - expected, 2)) / (any_value(n) - 2)) AS stderr FROM e GROUP BY series),
w AS (SELECT e.*, CASE WHEN y > expected THEN 'Higher' ELSE 'Lower' END AS direction
      FROM e JOIN d USING (series) WHERE abs(y - expected) > 1.959963984540054 * stderr)
SELECT level, zone, channel, shop_id, day, y AS metric, expected, direction,
       CASE WHEN EXISTS (SELECT 1 FROM w b WHERE b.level = 'company' AND b.day = w.day AND b.direction = w.direction) THEN 'company'
            WHEN level <> 'company' AND EXISTS (SELECT 1 FROM w b WHERE b.level = 'zone' AND b.day = w.day AND b.direction = w.direction
                         AND b.zone IS NOT DISTINCT FROM w.zone) THEN 'zone'
            WHEN level IN ('channel', 'shop') AND EXISTS (SELECT 1 FROM w b WHERE b.level = 'channel' AND b.day = w.day AND b.direction = w.direction
                         AND b.zone IS NOT DISTINCT FROM w.zone AND b.channel IS NOT DISTINCT FROM w.channel) THEN 'channel'
            ELSE level END AS root_level
FROM w
