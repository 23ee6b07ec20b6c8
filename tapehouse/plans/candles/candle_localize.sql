SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no,
    floor(epoch(ts))::BIGINT AS epoch_seconds,
    strftime(local_ts, '%Y-%m-%dT%H:%M:%S.000000+0530') AS archive_text, date_trunc('minute', ts) AS minute_ts,
    strftime(local_ts, '%Y-%m-%d %H:%M') AS minute_text, local_ts::DATE AS trade_date
FROM (SELECT *, timezone('Asia/Kolkata', ts) AS local_ts FROM stored_candles)
