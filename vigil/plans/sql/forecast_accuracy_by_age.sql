-- Forecasts of every training against the merged results, by the training's age.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
m AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok) WHERE rk = 1),
b AS (SELECT *, row_number() OVER (PARTITION BY alert_name, trained_at, group_cols, date_col
                                   ORDER BY expected DESC, stderr DESC) AS nth
      FROM model_bands WHERE NOT in_sample AND isfinite(expected) AND isfinite(stderr)),
j AS (SELECT b.alert_name, date_diff('second', trained_at, b.date_col) // 86400 AS age_days, m.metric, expected, stderr
      FROM b JOIN m ON b.alert_name = m.alert_name AND b.group_cols = m.group_cols AND b.date_col = m.date_col
      WHERE nth = 1 AND isfinite(m.metric))
SELECT alert_name, age_days, count(*) AS points, avg(metric - expected) AS bias, avg(abs(metric - expected)) AS mean_error,
       sum(abs(metric - expected)) / nullif(sum(abs(metric)), 0) AS relative_error,
       avg(CASE WHEN abs(metric - expected) <= 1.959964 * stderr THEN 1.0 ELSE 0.0 END) AS coverage
FROM j GROUP BY ALL
