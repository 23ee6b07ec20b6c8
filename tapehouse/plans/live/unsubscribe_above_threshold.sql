-- uses: typed_messages
SELECT seq, symbol, recv_ts, field.ltp, coalesce(field.ltp > threshold, false) AS stopped
FROM typed_messages
LEFT JOIN (SELECT symbol, min(threshold) AS threshold FROM unsubscribe_rules WHERE isfinite(threshold)
    GROUP BY ALL) USING (symbol)
WHERE symbol <> '' AND type IN ('sf', 'if')
QUALIFY seq <= coalesce(min(seq) FILTER (field.ltp > threshold) OVER (PARTITION BY symbol), seq)
