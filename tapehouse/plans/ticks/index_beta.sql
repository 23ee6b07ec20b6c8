WITH benchmark AS (
    SELECT symbol FROM index_ticks WHERE isfinite(ltp) AND ltp > 0
    GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
), prices AS (
    SELECT is_market, symbol, epoch_us(recv_ts) // 900000000 AS period, last(ltp ORDER BY recv_ts, tick_id) AS price
    FROM (
        SELECT *, true AS is_market FROM index_ticks SEMI JOIN benchmark USING (symbol)
        UNION ALL BY NAME
        SELECT *, false AS is_market FROM captured_ticks
    )
    WHERE isfinite(ltp) AND ltp > 0
    GROUP BY ALL
), moves AS (
    SELECT is_market, symbol, p.period, ln(p.price / q.price) AS move
    FROM prices AS p JOIN prices AS q USING (is_market, symbol)
    WHERE q.period = p.period - 1 AND abs(move) <= 0.2
)
SELECT s.symbol, m.symbol AS benchmark, count(*) AS n_periods, regr_slope(s.move, m.move) AS beta,
    if(count(DISTINCT s.move) > 1, corr(s.move, m.move), NULL) AS correlation
FROM moves AS s JOIN moves AS m USING (period)
WHERE m.is_market AND NOT s.is_market
GROUP BY 1, 2
HAVING count(*) >= 10 AND count(DISTINCT m.move) > 1
