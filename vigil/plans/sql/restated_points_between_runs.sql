-- Keys scored with at least two different metric values.
SELECT alert_name, date_col, group_cols,
       count(DISTINCT metric) AS versions, min(metric) AS min_metric, max(metric) AS max_metric,
       count(DISTINCT run_at) AS runs, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM detector_runs
WHERE is_anomaly IS NOT NULL AND metric IS NOT NULL
GROUP BY alert_name, date_col, group_cols
HAVING count(DISTINCT metric) >= 2
