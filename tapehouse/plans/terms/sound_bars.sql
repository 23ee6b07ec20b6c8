SELECT *, timezone('Asia/Kolkata', ts) AS local_ts, local_ts::DATE AS trade_date,
    local_ts::TIME >= '09:15:00' AND local_ts::TIME < '15:30:00' AS in_session
FROM stored_candles
WHERE isfinite(open + high + low + close + volume) AND low > 0 AND volume >= 0
    AND open BETWEEN low AND high AND close BETWEEN low AND high
