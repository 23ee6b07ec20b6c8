-- uses: sound_bars
SELECT symbol, ts, sum(volume) OVER day AS day_volume,
    sum((high + low + close) / 3 * volume) OVER day / nullif(day_volume, 0) AS vwap
FROM sound_bars
WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY ts)
