-- Latest successful training per model, from the operation log.
SELECT model_name, max(operation_time) AS last_trained
FROM (SELECT CASE WHEN json_valid(op_data) THEN json_extract_string(op_data, '$.model_name') END AS model_name,
             operation_time
      FROM op_log
      WHERE operation = 'model_train' AND severity <> 'ERROR')
WHERE model_name IS NOT NULL
GROUP BY model_name
