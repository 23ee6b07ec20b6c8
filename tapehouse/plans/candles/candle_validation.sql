WITH finite AS (
    SELECT symbol, ts, timezone('Asia/Kolkata', ts)::TIME AS clock,
        if(isfinite(COLUMNS('^(open|high|low|close|volume)$')), COLUMNS('^(open|high|low|close|volume)$'), NULL) AS "\1"
    FROM stored_candles
)
SELECT symbol, ts, [fault FOR fault IN [
    if(open + high + low + close + volume IS NULL, 'missing_value', NULL),
    if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'bad_price', NULL),
    if(high < low, 'high_below_low', NULL),
    if(open > high OR open < low OR close > high OR close < low, 'outside_range', NULL),
    if(volume < 0, 'negative_volume', NULL),
    if(epoch_us(ts) % 60000000 <> 0, 'off_minute', NULL),
    if(clock < '09:15:00' OR clock >= '15:30:00', 'off_session', NULL)
] IF fault IS NOT NULL] AS faults
FROM finite
WHERE len(faults) > 0
