-- Resolved alert rows: hashed name, name lists, defaults.
SELECT lower(sha1(alert)) AS alert_name,
       alert,
       type,
       "table" AS source_table,
       regexp_extract_all(ml_columns, '[A-Za-z0-9_]+')[1] AS metric,
       regexp_extract_all(ml_columns, '[A-Za-z0-9_]+') AS ml_columns,
       regexp_extract_all(grouping_columns, '[A-Za-z0-9_]+') AS grouping_columns,
       date_column, entity_column, population_col, min_population,
       train_window_days, retrain_interval_days, anomaly_threshold,
       coalesce(backfill_days, 0) AS backfill_days,
       error_check,
       coalesce(region, 'RU') AS region,
       coalesce(granularity, 'DAILY') AS granularity,
       explanation_format,
       TRY_CAST(trim(minimal_divergence) AS DOUBLE) AS minimal_divergence
FROM alert_defs
WHERE type IS NOT NULL
