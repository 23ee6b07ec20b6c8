-- uses: current_events
SELECT account_id, id AS trade_id, first_seq, first_ts AS traded_at,
    if(regexp_full_match(doc -> 'orderId', '".*"|-?\d+'), doc ->> 'orderId', NULL) AS order_id,
    if(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> 'symbol', NULL) AS symbol,
    if(json_type(doc, '$.productType') = 'VARCHAR', doc ->> 'productType', NULL) AS product,
    if(json_type(doc, '$.side') LIKE '%BIGINT', doc ->> 'side', NULL)::INT AS side,
    if(json_type(doc, '$.qty') LIKE '%BIGINT', doc ->> 'qty', NULL)::BIGINT AS qty,
    try_cast((doc -> 'price')::VARCHAR AS DOUBLE) AS price
FROM current_events
WHERE channel = 'OnTrades' AND symbol <> '' AND side IN (1, -1) AND qty > 0 AND price > 0
