-- Merged points per alert and how many exceed each candidate threshold.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok) WHERE rk = 1),
p AS (SELECT * FROM m WHERE anomaly_probability IS NOT NULL),
t AS (SELECT unnest([0.9, 0.95, 0.99, 0.999]) AS threshold)
SELECT alert_name, CAST(threshold AS DOUBLE) AS threshold, count(*) AS points,
       count(*) FILTER (WHERE anomaly_probability > threshold) AS flagged
FROM p, t GROUP BY alert_name, threshold
