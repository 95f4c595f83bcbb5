-- Merged scores of 'Revenue per shop' joined to that alert's canonical shop rows.
WITH s AS (SELECT DISTINCT * FROM detector_runs WHERE is_anomaly IS NOT NULL),
bad AS (SELECT DISTINCT run_at, alert_name FROM s
        GROUP BY run_at, alert_name, date_col, group_cols HAVING count(*) >= 2),
ok AS (SELECT s.* FROM s ANTI JOIN bad ON s.run_at = bad.run_at AND s.alert_name = bad.alert_name),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_name, date_col, group_cols ORDER BY run_at DESC) AS rk FROM ok) WHERE rk = 1
      AND alert_name = lower(sha1('Revenue per shop'))),
src AS (
    SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN TRY_CAST(day AS TIMESTAMP) END AS date_col,
           CASE WHEN trim(revenue) = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_matches(trim(revenue), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(revenue) AS DOUBLE)
           END AS metric,
           concat_ws('.', CAST(shop_id AS VARCHAR), channel) AS group_cols,
           CAST(visits AS DOUBLE) AS population, shop_id, zone, channel, loaded_at
    FROM shop_daily),
w AS (SELECT * FROM src WHERE date_col > (SELECT max(date_col) FROM src) - INTERVAL 90 DAY AND population >= 20)
SELECT m.alert_name, m.date_col, m.group_cols, w.metric, w.population, m.is_anomaly, m.lower_bound,
       m.upper_bound, m.anomaly_probability, w.shop_id, w.zone, w.channel, w.loaded_at
FROM m JOIN w ON m.date_col = w.date_col AND m.group_cols = w.group_cols
