-- uses: sound_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM sound_bars
), smoothed AS (
    SELECT symbol, ts, n, close AS ema_fast, close AS ema_slow, 0::DOUBLE AS signal_line FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.ts, b.n, (2 * close + 11 * ema_fast) / 13 AS fast, (2 * close + 25 * ema_slow) / 27 AS slow,
        (2 * (fast - slow) + 8 * signal_line) / 10
    FROM smoothed AS s JOIN numbered AS b ON b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT symbol, ts, ema_fast, ema_slow, ema_fast - ema_slow AS macd, signal_line FROM smoothed
