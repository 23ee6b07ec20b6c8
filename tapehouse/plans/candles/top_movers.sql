-- uses: daily_bars
WITH days AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS price_change FROM daily_bars
), boards AS (
    SELECT *, 'gainers' AS board, price_change AS score FROM days WHERE price_change > 0
    UNION ALL SELECT *, 'losers', -price_change FROM days WHERE price_change < 0
    UNION ALL SELECT *, 'volume', volume FROM days WHERE volume > 0
)
SELECT trade_date, board,
    (row_number() OVER (PARTITION BY trade_date, board ORDER BY score DESC, symbol))::INT AS place,
    symbol, close, price_change, volume
FROM boards
QUALIFY place <= 5
