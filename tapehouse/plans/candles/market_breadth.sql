-- uses: daily_bars
SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (close > earlier[-1]) AS n_up,
    count(*) FILTER (close < earlier[-1]) AS n_down, count(*) FILTER (close = earlier[-1]) AS n_flat,
    count(*) FILTER (len(earlier) = 20 AND close > list_max(earlier)) AS n_new_highs,
    count(*) FILTER (len(earlier) = 20 AND close < list_min(earlier)) AS n_new_lows,
    (sum(n_up - n_down) OVER (ORDER BY trade_date))::BIGINT AS advance_decline
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        AS earlier
    FROM daily_bars
)
GROUP BY trade_date
