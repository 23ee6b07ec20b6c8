-- uses: messages
SELECT seq, symbol,
    max(recv_ts) OVER (PARTITION BY symbol, trade_date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS silent_from,
    recv_ts AS silent_until, (epoch_us(recv_ts) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM messages
WHERE symbol <> '' AND type IN ('sf', 'dp', 'if')
QUALIFY silent_seconds > 300
