-- uses: typed_messages, messages
WITH quotes AS (
    SELECT seq, symbol, recv_ts, field.ltp, lands_first,
        min(seq) FILTER (field.ltp > threshold) OVER (PARTITION BY symbol) AS stop,
        min(seq) FILTER (field.ltp > threshold AND lands_first) OVER (PARTITION BY symbol) AS first_stop
    FROM (SELECT *, trade_date = (SELECT max(trade_date) FROM messages) AS lands_first FROM typed_messages)
    LEFT JOIN (SELECT symbol, min(threshold) AS threshold FROM unsubscribe_rules WHERE isfinite(threshold)
        GROUP BY ALL) USING (symbol)
    WHERE symbol <> '' AND type IN ('sf', 'if')
)
SELECT seq, symbol, recv_ts, ltp,
    CASE WHEN seq = stop THEN 'stopped' WHEN seq > stop THEN 'retracted' ELSE 'delivered' END AS status
FROM quotes
WHERE seq <= coalesce(if(lands_first, first_stop, stop), seq)
