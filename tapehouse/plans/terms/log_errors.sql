SELECT
    if(json_type(doc, '$.message.API') = 'VARCHAR', doc ->> '$.message.API', NULL) AS endpoint,
    if(json_type(doc, '$.taskName') = 'VARCHAR', doc ->> '$.taskName', NULL) AS task,
    if(json_type(doc, '$.message.error') = 'VARCHAR', doc ->> '$.message.error', NULL) AS error,
    try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S,%g%z') AS ts
FROM (SELECT try_cast(log_line AS JSON) AS doc FROM api_log)
WHERE (doc ->> '$.level') = 'ERROR'
