-- uses: sound_bars
SELECT symbol, ts, close, if(len(closes) = 20, list_avg(closes), NULL) AS middle_band,
    middle_band + 2 * list_stddev_pop(closes) AS upper_band, middle_band - 2 * list_stddev_pop(closes) AS lower_band
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS closes FROM sound_bars)
