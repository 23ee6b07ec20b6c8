-- uses: typed_messages
SELECT symbol, to_timestamp(last_traded_time // 60 * 60) AS ts,
    first(ltp ORDER BY last_traded_time, seq) AS open, max(ltp) AS high, min(ltp) AS low,
    last(ltp ORDER BY last_traded_time, seq) AS close, sum(coalesce(last_traded_qty, 0))::DOUBLE AS volume,
        count(*) AS n_trades
FROM (
    FROM (SELECT *, field.* FROM typed_messages)
    WHERE type = 'sf' AND symbol <> '' AND ltp > 0 AND abs(epoch(recv_ts) - last_traded_time) <= 600
    QUALIFY seq = min(seq) OVER (PARTITION BY symbol, last_traded_time, vol_traded_today)
)
GROUP BY ALL
