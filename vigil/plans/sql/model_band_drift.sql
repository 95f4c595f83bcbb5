-- Bands of each alert's newest training against those of the training before it.
WITH t AS (SELECT alert_name, trained_at, dense_rank() OVER (PARTITION BY alert_name ORDER BY trained_at DESC) AS age
           FROM (SELECT DISTINCT alert_name, trained_at FROM model_bands)),
b AS (SELECT *, row_number() OVER (PARTITION BY alert_name, trained_at, group_cols, date_col
                                   ORDER BY expected DESC, stderr DESC) AS nth
      FROM model_bands WHERE isfinite(expected) AND isfinite(stderr)),
n AS (SELECT b.* FROM b JOIN t USING (alert_name, trained_at) WHERE nth = 1 AND age = 1),
p AS (SELECT b.* FROM b JOIN t USING (alert_name, trained_at) WHERE nth = 1 AND age = 2)
SELECT n.alert_name, n.group_cols, n.trained_at, p.trained_at AS previous_trained_at, count(*) AS days,
       avg(n.expected - p.expected) AS mean_shift, max(abs(n.expected - p.expected)) AS max_shift,
       avg(n.stderr) / nullif(avg(p.stderr), 0) AS width_ratio
FROM n JOIN p ON n.alert_name = p.alert_name AND n.group_cols = p.group_cols AND n.date_col = p.date_col
GROUP BY ALL
