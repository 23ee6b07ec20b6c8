SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS line_no,
    strftime(timezone('Asia/Kolkata', ts), '%Y-%m-%dT%H:%M:%S.000000+0530') AS time_text, open, high, low, close, volume
FROM stored_candles
