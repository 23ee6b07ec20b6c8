-- uses: daily_bars
WITH splits AS (
    SELECT symbol, trade_date, k
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) / open AS ratio FROM daily_bars)
    JOIN unnest([2, 5, 10]) AS factors (k) ON 0.9 * k < ratio AND ratio < 1.1 * k
)
SELECT symbol, ts, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
    volume * factor AS volume, factor
FROM (
    SELECT *, (SELECT coalesce(product(k), 1) FROM splits AS s
        WHERE s.symbol = b.symbol AND s.trade_date > b.trade_date) AS factor
    FROM sound_bars AS b
)
