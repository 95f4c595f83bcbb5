-- Fourteen-day forecasts from each zone's latest day with widening bands.
WITH RECURSIVE l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
y AS (SELECT zone, CAST(ts AS DATE) AS day, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS y
      FROM l WHERE zone IS NOT NULL AND amount IS NOT NULL GROUP BY zone, CAST(ts AS DATE)),
p_all AS (SELECT c.zone, c.day, pr.y AS x, c.y FROM y c JOIN y pr ON pr.zone = c.zone AND pr.day = c.day - 1),
p AS (SELECT * FROM p_all WHERE true),
f AS (SELECT zone, count(*) AS n_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM p GROUP BY zone),
e AS (SELECT p.zone, sum(pow(p.y - f.intercept - f.slope * p.x, 2)) AS sse FROM p JOIN f ON p.zone = f.zone
      WHERE f.slope IS NOT NULL GROUP BY p.zone),
m AS (SELECT f.zone, n_pairs, intercept, slope,
             CASE WHEN n_pairs >= 3 AND slope IS NOT NULL THEN sqrt(sse / (n_pairs - 2)) END AS stderr
      FROM f LEFT JOIN e ON f.zone = e.zone),
lst AS (SELECT zone, max(day) AS last_day FROM y GROUP BY zone),
st AS (SELECT m.zone, lst.last_day, y.y AS last_y, m.intercept, m.slope, m.stderr
       FROM m JOIN lst ON m.zone = lst.zone JOIN y ON y.zone = lst.zone AND y.day = lst.last_day
       WHERE m.stderr IS NOT NULL),
fc AS (SELECT zone, last_day, intercept, slope, stderr, 0 AS h, last_y AS expected, CAST(0 AS DOUBLE) AS vf FROM st
       UNION ALL
       SELECT zone, last_day, intercept, slope, stderr, h + 1, intercept + slope * expected,
              vf + pow(slope, 2 * h)
       FROM fc WHERE h < 14)
SELECT zone, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS day, CAST(h AS BIGINT) AS horizon, expected,
       expected - 1.959963984540054 * stderr * sqrt(vf) AS lower_bound,
       expected + 1.959963984540054 * stderr * sqrt(vf) AS upper_bound
FROM fc WHERE h >= 1
