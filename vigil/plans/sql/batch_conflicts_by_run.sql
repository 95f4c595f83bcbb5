-- Keys with several different scored rows inside one batch.
SELECT run_at, alert_name, date_col, group_cols, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL)
GROUP BY run_at, alert_name, date_col, group_cols
HAVING count(*) >= 2
