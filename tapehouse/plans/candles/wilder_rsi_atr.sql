-- uses: daily_bars
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER history AS n, lag(close) OVER history AS previous,
        greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
        greatest(high, previous) - least(low, previous) AS true_range
    FROM daily_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), smoothed AS (
    SELECT symbol, max(n) AS n, avg(gain) AS up, avg(loss) AS down, avg(true_range) AS atr
    FROM days WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT d.symbol, d.n, (13 * up + gain) / 14, (13 * down + loss) / 14, (13 * atr + true_range) / 14
    FROM smoothed AS s JOIN days AS d ON d.symbol = s.symbol AND d.n = s.n + 1
)
SELECT symbol, trade_date, close, if(up + down = 0, 50, 100 * up / (up + down)) AS rsi, atr
FROM days LEFT JOIN smoothed USING (symbol, n)
