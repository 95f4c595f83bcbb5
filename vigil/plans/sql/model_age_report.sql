-- Per stored model: trainings, failures, last success and whole days of age at 2024-07-01.
WITH t AS (
    SELECT CASE WHEN json_valid(op_data) THEN json_extract_string(op_data, '$.model_name') END AS mn,
           severity, operation_time
    FROM (SELECT DISTINCT * FROM op_log WHERE operation = 'model_train')),
s AS (
    SELECT mn,
           count(*) FILTER (WHERE severity <> 'ERROR') AS trainings,
           count(*) FILTER (WHERE severity = 'ERROR') AS failures,
           max(operation_time) FILTER (WHERE severity <> 'ERROR') AS last_trained
    FROM t WHERE mn IS NOT NULL GROUP BY mn)
SELECT c.model_name,
       coalesce(trainings, 0) AS trainings,
       coalesce(failures, 0) AS failures,
       last_trained,
       CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(last_trained)) / 86400000000) AS BIGINT) AS age_days
FROM model_catalog c LEFT JOIN s ON c.model_name = s.mn
