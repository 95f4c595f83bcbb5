-- Anomalies of each SKU's daily units, missing days as 0, over the 60 days to 2024-07-01.
WITH s AS (SELECT sku, min(day) AS first_date FROM sku_sales
           WHERE day IS NOT NULL AND qty > 5 GROUP BY sku),
spine AS (SELECT sku, CAST(d AS DATE) AS day
          FROM s, generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS g(d)
          WHERE first_date <= DATE '2024-07-01'),
filled AS (SELECT t.note, spine.sku, coalesce(t.qty, 0) AS qty, spine.day
FROM spine LEFT JOIN sku_sales t ON t.sku = spine.sku AND t.day = spine.day),
y AS (SELECT sku, day, avg(qty) AS y FROM filled WHERE day > DATE '2024-07-01' - 60 GROUP BY sku, day),
p_all AS (SELECT c.sku, c.day, pr.y AS x, c.y FROM y c JOIN y pr ON pr.sku = c.sku AND pr.day = c.day - 1),
p AS (SELECT * FROM p_all WHERE true),
f AS (SELECT sku, count(*) AS n_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM p GROUP BY sku),
e AS (SELECT p.sku, sum(pow(p.y - f.intercept - f.slope * p.x, 2)) AS sse FROM p JOIN f ON p.sku = f.sku
      WHERE f.slope IS NOT NULL GROUP BY p.sku),
m AS (SELECT f.sku, n_pairs, intercept, slope,
             CASE WHEN n_pairs >= 3 AND slope IS NOT NULL THEN sqrt(sse / (n_pairs - 2)) END AS stderr
      FROM f LEFT JOIN e ON f.sku = e.sku),
ins AS (SELECT p.sku, p.day, p.y AS metric, m.intercept + m.slope * p.x AS expected, m.stderr AS se
        FROM p JOIN m ON p.sku = m.sku WHERE m.stderr IS NOT NULL),
sc AS (SELECT *, expected - 1.959963984540054 * se AS lower_bound, expected + 1.959963984540054 * se AS upper_bound,
             abs(metric - expected) / (se * sqrt(2)) AS v FROM ins),
er AS (SELECT *, 1.0 / (1.0 + 0.3275911 * v) AS tt FROM sc),
pr AS (SELECT *, metric < lower_bound OR metric > upper_bound AS is_anomaly,
              CASE WHEN se = 0 THEN CASE WHEN metric = expected THEN 0.0 ELSE 1.0 END
                   ELSE 1 - ((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt * exp(-v * v)
              END AS anomaly_probability,
              CASE WHEN metric > upper_bound THEN 'Higher' WHEN metric < lower_bound THEN 'Lower' ELSE 'Middle' END AS direction
       FROM er)
SELECT sku, day, metric, expected, lower_bound, upper_bound, direction FROM pr WHERE is_anomaly
