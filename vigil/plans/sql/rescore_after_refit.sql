-- Stored results scored with the newest bands.  Results exist only for 'Revenue per shop'
-- (threshold 0.99, minimal divergence 0.05) and 'Shop visits' (0.95, error check 'population is null').
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
m AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok)
      WHERE rk = 1 AND isfinite(metric)),
a AS (SELECT lower(sha1('Revenue per shop')) AS alert_name, 0.99 AS t, 2.5758293035489004 AS z, 0.05 AS least
      UNION ALL SELECT lower(sha1('Shop visits')), 0.95, 1.959963984540054, NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY alert_name, group_cols, date_col ORDER BY expected DESC, stderr DESC) AS nth
      FROM (SELECT *, max(trained_at) OVER (PARTITION BY alert_name) AS newest FROM model_bands)
      WHERE trained_at = newest AND isfinite(expected) AND isfinite(stderr) AND stderr >= 0),
j AS (SELECT m.*, a.t, a.least, n.expected - a.z * n.stderr AS lo, n.expected + a.z * n.stderr AS hi,
             n.stderr AS se, abs(m.metric - n.expected) AS dev, dev / nullif(se * sqrt(2), 0) AS v, 1 / (1 + 0.3275911 * v) AS k
      FROM m JOIN a USING (alert_name) JOIN n ON n.alert_name = m.alert_name AND n.group_cols = m.group_cols AND n.date_col = m.date_col
      WHERE nth = 1),
p AS (SELECT *, CASE WHEN se = 0 THEN CASE WHEN dev = 0 THEN 0.0 ELSE 1.0 END
                     ELSE 1 - ((((1.061405429 * k - 1.453152027) * k + 1.421413741) * k - 0.284496736) * k + 0.254829592) * k * exp(-v * v) END AS prob
      FROM j),
v AS (SELECT alert_name, date_col, group_cols, population, least, metric, false AS stored, lo, hi, prob, prob > t AS anomalous FROM p
      UNION ALL SELECT alert_name, date_col, group_cols, population, least, metric, true, lower_bound, upper_bound, 0, is_anomaly FROM p),
d AS (SELECT *, CASE WHEN metric > hi THEN 'Higher' WHEN metric < lo THEN 'Lower' ELSE 'Middle' END AS direction,
             CASE WHEN metric > hi THEN metric / nullif(abs(hi), 0) - 1 WHEN metric < lo THEN 1 - metric / nullif(abs(lo), 0)
                  WHEN metric = lo AND metric = hi THEN 0 ELSE metric / nullif(abs((hi + lo) / 2), 0) END AS divergence FROM v),
c AS (SELECT *, least IS NULL AND population IS NULL AS is_error, CASE WHEN least IS NULL THEN false ELSE divergence < least END AS is_filtered,
             coalesce(anomalous AND NOT is_filtered, false) AS shown FROM d)
SELECT c.alert_name, c.date_col, c.group_cols, c.metric, c.lo AS lower_bound, c.hi AS upper_bound, c.prob AS anomaly_probability,
       c.anomalous AS is_anomaly, c.direction, c.divergence, c.is_error, c.is_filtered,
       CASE WHEN c.shown AND NOT o.shown THEN 'raised' WHEN o.shown AND NOT c.shown THEN 'cleared' ELSE 'none' END AS change
FROM c JOIN c o ON o.stored AND o.alert_name = c.alert_name AND o.group_cols = c.group_cols AND o.date_col = c.date_col
WHERE NOT c.stored
