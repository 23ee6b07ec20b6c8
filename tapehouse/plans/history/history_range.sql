-- uses: request_spans
SELECT DISTINCT symbol, date_format, range_from, range_to, ts, open, high, low, close, volume
FROM request_spans JOIN stored_candles USING (symbol)
WHERE epoch_us(ts) BETWEEN first_micro AND last_micro
