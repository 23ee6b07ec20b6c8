-- uses: ticks, sound_bars
WITH prints AS (
    SELECT DISTINCT symbol, to_timestamp(last_traded_time) AS traded_at, ltp
    FROM ticks
    WHERE symbol LIKE '%-EQ' AND is_priced AND abs(epoch(recv_ts) - last_traded_time) <= 86400
)
SELECT p.symbol, timezone('Asia/Kolkata', traded_at)::DATE AS trade_date,
    count(*) FILTER (ltp BETWEEN low AND high) AS n_inside, count(*) FILTER (ltp NOT BETWEEN low AND high) AS n_outside,
    count(*) FILTER (ts IS NULL) AS n_without_bar,
    max(CASE WHEN ltp > high THEN ltp - high WHEN ltp < low THEN low - ltp END) AS max_excess
FROM prints AS p LEFT JOIN sound_bars AS b ON b.symbol = p.symbol AND ts = date_trunc('minute', traded_at)
GROUP BY 1, 2
