SELECT *,
    if(json_type(doc, '$.code') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'code' AS INT), NULL) AS code,
    if(json_type(doc, '$.message') = 'VARCHAR', doc ->> 'message', NULL) AS message,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 's') = 'ok' THEN 'ok'
        WHEN code = -16 OR lower(message) LIKE '%authenticate%' THEN 'auth_error'
        ELSE 'api_error'
    END AS status,
    if(status = 'ok', coalesce(json_array_length(doc, '$.candles'), 0)::BIGINT, NULL) AS n_candles
FROM (SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL)::JSON AS doc FROM history_responses)
