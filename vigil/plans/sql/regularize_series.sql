-- Daily grid of the training series of 'Revenue by zone and channel'.
WITH t AS (
    SELECT date_col, metric, group_cols FROM (
        SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN TRY_CAST(day AS TIMESTAMP) END AS date_col,
               CASE WHEN trim(revenue) = 'NaN' THEN CAST('NaN' AS DOUBLE)
                    WHEN regexp_matches(trim(revenue), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(revenue) AS DOUBLE)
               END AS metric,
               concat_ws('.', zone, channel) AS group_cols,
               CAST(visits AS DOUBLE) AS population
        FROM shop_daily) s
    WHERE date_col > (SELECT max(CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN TRY_CAST(day AS TIMESTAMP) END) FROM shop_daily) - INTERVAL 120 DAY
      AND population >= 50 AND date_col < TIMESTAMP '2024-06-30 00:00:00'),
r AS (SELECT * FROM t WHERE date_col IS NOT NULL),
st AS (SELECT group_cols, min(date_col) AS start FROM r GROUP BY group_cols),
steps AS (
    SELECT r.group_cols, st.start,
           CAST(floor((epoch_us(r.date_col) - epoch_us(st.start)) / 86400000000) AS BIGINT) AS step,
           avg(CASE WHEN isfinite(r.metric) THEN r.metric END) AS value
    FROM r JOIN st ON r.group_cols = st.group_cols
    GROUP BY r.group_cols, st.start, step),
v AS (SELECT * FROM steps WHERE value IS NOT NULL),
b AS (SELECT group_cols, start, min(step) AS lo, max(step) AS hi FROM v GROUP BY group_cols, start),
sp AS (SELECT group_cols, start, unnest(range(lo, hi + 1)) AS step FROM b),
g AS (SELECT sp.group_cols, sp.start, sp.step, v.value
      FROM sp LEFT JOIN v ON sp.group_cols = v.group_cols AND sp.step = v.step),
w AS (
    SELECT *,
           last_value(CASE WHEN value IS NOT NULL THEN step END IGNORE NULLS) OVER (PARTITION BY group_cols ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps,
           last_value(value IGNORE NULLS) OVER (PARTITION BY group_cols ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
           first_value(CASE WHEN value IS NOT NULL THEN step END IGNORE NULLS) OVER (PARTITION BY group_cols ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ns,
           first_value(value IGNORE NULLS) OVER (PARTITION BY group_cols ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
    FROM g)
SELECT group_cols,
       make_timestamp(epoch_us(start) + step * 86400000000) AS date_col,
       coalesce(value, pv + (nv - pv) * (step - ps) / (ns - ps)) AS metric,
       value IS NULL AS interpolated
FROM w
