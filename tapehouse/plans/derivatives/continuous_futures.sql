-- uses: fetched
WITH bars AS (
    SELECT *, regexp_extract(symbol, '^NSE:(.+)[23]\d(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)FUT$', 1)
        AS underlying
    FROM fetched
    WHERE resolution = 'D' AND is_sound AND underlying <> ''
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol, trade_date)
), fronts AS (
    FROM bars QUALIFY row_number() OVER (PARTITION BY underlying,
        trade_date ORDER BY strptime(symbol[-8:-4], '%y%b')) = 1
), steps AS (
    SELECT *, lag({symbol: symbol, day: trade_date, close: close}) OVER (PARTITION BY underlying ORDER BY trade_date)
        AS eve
    FROM fronts
), rolls AS (
    SELECT s.*, coalesce(s.symbol <> eve.symbol, false) AS rolled,
        coalesce(if(rolled, b.close / eve.close, NULL), 1) AS ratio
    FROM steps AS s LEFT JOIN bars AS b ON b.symbol = s.symbol AND b.trade_date = eve.day
)
SELECT underlying, trade_date, symbol, close, volume, rolled,
    close * coalesce(product(ratio) OVER later, 1) AS adjusted_close
FROM rolls
WINDOW later AS (PARTITION BY underlying ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
