-- uses: valid_trades, ticks
SELECT account_id, trade_id, t.symbol, side, qty, price, traded_at,
    if(epoch_us(traded_at) - epoch_us(recv_ts) <= 300000000, last_mid, NULL) AS mid,
    10000 * side * (price - mid) / mid AS slippage_bps
FROM valid_trades AS t
ASOF LEFT JOIN (SELECT symbol, recv_ts, arg_max(mid, tick_id) AS last_mid FROM ticks WHERE is_two_sided
    GROUP BY ALL) AS b
    ON b.symbol = t.symbol AND traded_at >= recv_ts
