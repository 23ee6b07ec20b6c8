-- uses: sound_bars
SELECT symbol, trade_date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM sound_bars
GROUP BY ALL
