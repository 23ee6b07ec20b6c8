-- uses: fetched
SELECT * FROM (
    SELECT symbol, ts, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
        unnest([s.open, s.high, s.low, s.close, s.volume]) AS stored_value,
        unnest([f.open, f.high, f.low, f.close, f.volume]) AS fetched_value, response_id
    FROM stored_candles AS s JOIN fetched AS f USING (symbol, ts)
    WHERE resolution = '1'
)
WHERE stored_value IS DISTINCT FROM fetched_value
