-- uses: sound_bars
SELECT symbol, resolution, timezone('Asia/Kolkata', CASE resolution
        WHEN 'W' THEN date_trunc('week', local_ts)
        WHEN 'M' THEN date_trunc('month', local_ts)
        ELSE time_bucket(to_minutes(try_cast(resolution AS INT)), local_ts, TIMESTAMP '2000-01-01 09:15:00')
    END::TIMESTAMP) AS period_start,
    arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
    sum(volume) AS volume, count(*) AS n_bars
FROM sound_bars, unnest(['5', '15', '60', 'W', 'M']) AS resolutions (resolution)
WHERE in_session
GROUP BY ALL
