-- Distinct failed trainings with model and message.
SELECT name, operation_time,
       CASE WHEN json_valid(op_data) THEN json_extract_string(op_data, '$.model_name') END AS model_name,
       CASE WHEN json_valid(op_data) THEN json_extract_string(op_data, '$.message') END AS message
FROM (SELECT DISTINCT * FROM op_log WHERE operation = 'model_train' AND severity = 'ERROR')
