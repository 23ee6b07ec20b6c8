-- uses: typed_messages
SELECT symbol, seq, recv_ts, ltp, ch, chp, open_price, high_price, low_price, prev_close_price, bid_price, ask_price,
    vol_traded_today
FROM (SELECT *, field.* FROM typed_messages)
WHERE symbol <> '' AND type IN ('sf', 'if') AND ltp IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
