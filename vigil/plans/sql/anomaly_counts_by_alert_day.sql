-- Feed rows per alert and day, by direction.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
m AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok) WHERE rk = 1),
d AS (SELECT *, CASE WHEN metric > upper_bound THEN 'Higher' WHEN metric < lower_bound THEN 'Lower' ELSE 'Middle' END AS direction FROM m),
v AS (SELECT *, CASE WHEN direction = 'Higher' THEN metric / NULLIF(abs(upper_bound), 0) - 1
                     WHEN direction = 'Lower' THEN 1 - metric / NULLIF(abs(lower_bound), 0)
                     WHEN metric = lower_bound AND metric = upper_bound THEN 0
                     ELSE metric / NULLIF(abs((upper_bound + lower_bound) / 2), 0) END AS divergence FROM d),
c AS (SELECT v.*,
             CASE WHEN v.alert_name = lower(sha1('Revenue per shop')) THEN false
                  WHEN v.alert_name = lower(sha1('Shop visits')) THEN coalesce(population IS NULL, false)
                  ELSE false END AS is_error,
             CASE WHEN v.alert_name = lower(sha1('Revenue per shop')) THEN divergence < 0.05
                  ELSE false END AS is_filtered
      FROM v), f AS (SELECT * FROM c WHERE is_anomaly AND is_filtered = false)
SELECT alert_name, date_col, count(*) AS anomalies,
       count(*) FILTER (WHERE direction = 'Higher') AS higher,
       count(*) FILTER (WHERE direction = 'Lower') AS lower,
       count(*) FILTER (WHERE is_error) AS errors
FROM f GROUP BY alert_name, date_col
