SELECT *, min(seq) OVER entry AS first_seq, arg_min(recv_ts, seq) OVER entry AS first_ts
FROM (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS doc, doc ->> '$.id' AS id
    FROM account_events
    WHERE channel IN ('OnOrders', 'OnTrades', 'OnPositions')
        AND (json_type(doc, '$.id') = 'VARCHAR' OR regexp_full_match(id, '-?\d+'))
)
WINDOW entry AS (PARTITION BY account_id, channel, id)
QUALIFY seq = max(seq) OVER entry
