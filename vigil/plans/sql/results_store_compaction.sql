-- Versions written before 2024-06-17 that a later version of the same key replaced.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
v AS (SELECT 'result' AS kind, alert_name, group_cols, date_col, run_at AS version_at FROM ok
      UNION SELECT 'band', alert_name, group_cols, date_col, trained_at FROM model_bands)
SELECT o.kind, o.alert_name, o.group_cols, o.date_col, o.version_at, min(n.version_at) AS superseded_at
FROM v o JOIN v n ON o.kind = n.kind AND o.alert_name = n.alert_name AND o.group_cols = n.group_cols
                 AND o.date_col = n.date_col AND n.version_at > o.version_at
WHERE o.version_at < TIMESTAMP '2024-06-17'
GROUP BY ALL
