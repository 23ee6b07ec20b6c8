-- uses: listed, fetched, sound_bars
WITH starts AS (
    SELECT symbol, TIMESTAMPTZ '2025-03-07 14:00:00+05:30' AS now, coalesce(max(ts), now - to_hours(1095 * 24)) AS start
    FROM listed LEFT JOIN stored_candles USING (symbol)
    WHERE kind = 'equity'
    GROUP BY symbol
), updates AS (
    SELECT * FROM fetched JOIN starts USING (symbol) WHERE resolution = '1' AND start <= ts AND ts < now
)
SELECT symbol, trade_date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (
    FROM sound_bars SEMI JOIN starts USING (symbol) ANTI JOIN updates USING (symbol, ts)
    UNION ALL BY NAME
    FROM updates WHERE is_sound
)
GROUP BY symbol, trade_date
