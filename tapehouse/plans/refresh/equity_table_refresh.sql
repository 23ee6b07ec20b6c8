-- uses: listed, fetched
WITH starts AS (
    SELECT symbol, epoch(TIMESTAMPTZ '2025-03-07 14:00:00+05:30') AS now,
        coalesce(floor(epoch(max(ts))) + 86400, now - 1095 * 86400) AS start
    FROM listed LEFT JOIN stored_candles USING (symbol)
    WHERE kind = 'equity'
    GROUP BY symbol
)
SELECT symbol, ts, open, high, low, close, volume FROM stored_candles
UNION ALL
SELECT symbol, ts, open, high, low, close, volume
FROM fetched JOIN starts USING (symbol)
WHERE resolution = '1' AND epoch(ts) BETWEEN start AND now - 60 AND (epoch(ts) - start) % 8640000 <= 8640000 - 60
