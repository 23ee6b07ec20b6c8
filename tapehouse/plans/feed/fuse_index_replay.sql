-- uses: fused_ticks
SELECT symbol, id, first_seq, n_messages, seq, recv_ts,
    ltp, prev_close_price, ch, chp, exch_feed_time, high_price, low_price, open_price, type
FROM fused_ticks
WHERE kind = 'index'
