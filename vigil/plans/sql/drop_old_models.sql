-- Stored models whose ten training settings match no alert typed 'arima'.
WITH a AS (
    SELECT "table" AS t, date_column AS dc,
           regexp_extract_all(ml_columns, '[A-Za-z0-9_]+')[1] AS m,
           regexp_extract_all(grouping_columns, '[A-Za-z0-9_]+') AS g,
           CAST(train_window_days AS DOUBLE) AS w,
           population_col AS p,
           CASE WHEN population_col IS NOT NULL THEN CAST(min_population AS DOUBLE) END AS mp,
           coalesce(region, 'RU') AS r,
           coalesce(granularity, 'DAILY') AS gr,
           CAST(coalesce(backfill_days, 0) AS DOUBLE) AS b
    FROM alert_defs WHERE type = 'arima'),
c AS (
    SELECT model_name, created_at,
           settings ->> '$.table' AS t, settings ->> '$.date_column' AS dc,
           settings ->> '$.metric' AS m,
           CAST(settings -> '$.grouping_columns' AS VARCHAR[]) AS g,
           TRY_CAST(settings ->> '$.train_window_days' AS DOUBLE) AS w,
           settings ->> '$.population_col' AS p,
           CASE WHEN settings ->> '$.population_col' IS NOT NULL
                THEN TRY_CAST(settings ->> '$.min_population' AS DOUBLE) END AS mp,
           settings ->> '$.region' AS r, settings ->> '$.granularity' AS gr,
           TRY_CAST(settings ->> '$.backfill_days' AS DOUBLE) AS b
    FROM model_catalog)
SELECT model_name, created_at FROM c
WHERE NOT EXISTS (
    SELECT 1 FROM a
    WHERE a.t IS NOT DISTINCT FROM c.t AND a.dc IS NOT DISTINCT FROM c.dc
      AND a.m IS NOT DISTINCT FROM c.m AND a.g IS NOT DISTINCT FROM c.g
      AND a.w IS NOT DISTINCT FROM c.w AND a.p IS NOT DISTINCT FROM c.p
      AND a.mp IS NOT DISTINCT FROM c.mp AND a.r IS NOT DISTINCT FROM c.r
      AND a.gr IS NOT DISTINCT FROM c.gr AND a.b IS NOT DISTINCT FROM c.b)
