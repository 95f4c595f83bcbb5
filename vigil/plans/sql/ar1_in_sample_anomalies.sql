-- Every pair-ending day scored against the zone's one-step band at threshold 0.95.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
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
ins AS (SELECT p.zone, p.day, p.y AS metric, m.intercept + m.slope * p.x AS expected, m.stderr AS se
        FROM p JOIN m ON p.zone = m.zone WHERE m.stderr IS NOT NULL),
sc AS (SELECT *, expected - 1.959963984540054 * se AS lower_bound, expected + 1.959963984540054 * se AS upper_bound,
             abs(metric - expected) / (se * sqrt(2)) AS v FROM ins),
er AS (SELECT *, 1.0 / (1.0 + 0.3275911 * v) AS tt FROM sc),
pr AS (SELECT *, metric < lower_bound OR metric > upper_bound AS is_anomaly,
              CASE WHEN se = 0 THEN CASE WHEN metric = expected THEN 0.0 ELSE 1.0 END
                   ELSE 1 - ((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt * exp(-v * v)
              END AS anomaly_probability,
              CASE WHEN metric > upper_bound THEN 'Higher' WHEN metric < lower_bound THEN 'Lower' ELSE 'Middle' END AS direction
       FROM er)
SELECT zone, day, metric, expected, lower_bound, upper_bound, is_anomaly, anomaly_probability, direction FROM pr
