-- uses: daily_bars
SELECT symbol, trade_date, close, log_return,
    if(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent * sqrt(252), NULL) AS volatility,
    1 - close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS drawdown
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) AS log_return FROM daily_bars)
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
