-- Scoring-run health per alert from anomaly_update log entries.
WITH u AS (SELECT DISTINCT * FROM op_log WHERE operation = 'anomaly_update'),
p AS (
    SELECT name,
           count(DISTINCT CASE WHEN severity = 'INFO' THEN operation_time END) AS runs,
           count(DISTINCT CASE WHEN severity = 'ERROR' THEN operation_time END) AS errors,
           max(CASE WHEN severity = 'INFO' THEN operation_time END) AS last_run,
           max(CASE WHEN severity = 'ERROR' THEN operation_time END) AS last_error_at
    FROM u GROUP BY name),
m AS (
    SELECT name, operation_time,
           min(CASE WHEN json_valid(op_data) THEN json_extract_string(op_data, '$.message') END) AS msg
    FROM u WHERE severity = 'ERROR' GROUP BY name, operation_time)
SELECT p.name, runs, errors, last_run, last_error_at, m.msg AS last_error_message,
       (last_run IS NULL OR (last_error_at IS NOT NULL AND last_error_at >= last_run)) AS last_run_failed
FROM p LEFT JOIN m ON p.name = m.name AND p.last_error_at = m.operation_time
