-- Each seq once; doc is null unless the message is a JSON object.
SELECT *, timezone('Asia/Kolkata', recv_ts)::DATE AS trade_date, json_keys(doc) AS keys,
    if(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> 'symbol', NULL) AS symbol,
    if(json_type(doc, '$.type') = 'VARCHAR', doc ->> 'type', NULL) AS type
FROM (
    SELECT seq, recv_ts, message, count(*) AS copies,
        if(json_type(try_cast(message AS JSON)) = 'OBJECT', message, NULL)::JSON AS doc
    FROM feed_messages
    GROUP BY seq, recv_ts, message
)
