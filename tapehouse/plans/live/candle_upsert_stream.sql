-- uses: fetched
WITH updates AS (SELECT symbol, ts, open, high, low, close, volume, response_id FROM fetched WHERE resolution = '1')
FROM updates UNION ALL BY NAME FROM stored_candles ANTI JOIN updates USING (symbol, ts)
