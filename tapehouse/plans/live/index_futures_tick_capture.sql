-- uses: fused_ticks, listed
SELECT * EXCLUDE (first_seq, n_messages) FROM fused_ticks SEMI JOIN listed USING (symbol) WHERE kind = 'future'
UNION ALL BY NAME
SELECT kind, symbol, id, seq, recv_ts, ltp, prev_close_price, ch, chp, exch_feed_time, high_price, low_price,
    open_price, type
FROM fused_ticks SEMI JOIN listed USING (symbol)
WHERE kind = 'index'
