-- Replay of all scoring runs: per key, the row of the latest successful batch.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name)
SELECT alert_name, date_col, group_cols, metric, population, is_anomaly, lower_bound, upper_bound,
       anomaly_probability, run_at AS last_run_at
FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok)
WHERE rk = 1
