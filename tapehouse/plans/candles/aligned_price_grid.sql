-- uses: sound_bars
WITH grid AS (
    SELECT DISTINCT symbol, timezone('Asia/Kolkata', trade_date + TIME '09:30:00' + to_minutes(15 * n)) AS grid_ts
    FROM sound_bars, range(25) AS quarters (n)
)
SELECT g.symbol, grid_ts, ts AS bar_ts, close, epoch(grid_ts) - epoch(ts) > 900 AS carried
FROM grid AS g ASOF LEFT JOIN sound_bars AS b ON g.symbol = b.symbol AND grid_ts > ts
