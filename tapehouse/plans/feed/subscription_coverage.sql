-- uses: messages, listed
WITH subscribed AS (
    SELECT symbol, kind, 'SymbolUpdate' AS channel FROM listed WHERE kind <> 'option'
    UNION ALL
    SELECT symbol, kind, 'DepthUpdate' FROM listed WHERE kind IN ('equity', 'future')
), heard AS (
    SELECT symbol, if(type = 'dp', 'DepthUpdate', 'SymbolUpdate') AS channel, recv_ts
    FROM messages
    WHERE symbol <> '' AND type IN ('sf', 'dp', 'if')
)
SELECT symbol, channel, kind, count(recv_ts) AS n_messages, min(recv_ts) AS first_ts, max(recv_ts) AS last_ts,
    CASE WHEN kind IS NULL THEN 'unsolicited' WHEN n_messages = 0 THEN 'silent' ELSE 'delivered' END AS finding
FROM subscribed FULL JOIN heard USING (symbol, channel)
GROUP BY symbol, channel, kind
