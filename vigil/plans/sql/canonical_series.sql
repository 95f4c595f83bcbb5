-- Canonical rows of 'Revenue by zone and channel': 120-day window, visits >= 50.
WITH s AS (
    SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN TRY_CAST(day AS TIMESTAMP) END AS date_col,
           CASE WHEN trim(revenue) = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_matches(trim(revenue), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(revenue) AS DOUBLE)
           END AS metric,
           concat_ws('.', zone, channel) AS group_cols,
           CAST(visits AS DOUBLE) AS population,
           *
    FROM shop_daily)
SELECT * FROM s
WHERE date_col > (SELECT max(date_col) FROM s) - INTERVAL 120 DAY
  AND population >= 50
