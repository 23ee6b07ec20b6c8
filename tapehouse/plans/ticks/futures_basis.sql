-- uses: ticks
WITH spots AS (
    SELECT symbol, recv_ts, arg_max(ltp, tick_id) AS ltp
    FROM (FROM index_ticks WHERE symbol LIKE '%-INDEX' UNION ALL BY NAME FROM captured_ticks WHERE symbol LIKE '%-EQ')
    WHERE isfinite(ltp) AND ltp > 0
    GROUP BY symbol, recv_ts
), futures AS (
    SELECT *, regexp_extract(symbol, '^(NSE:.+)[23]\d(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)FUT$', 1) AS name
    FROM ticks
    WHERE is_priced AND name <> ''
), matched AS (
    SELECT f.*, if(epoch_us(f.recv_ts) - epoch_us(s.recv_ts) <= 300000000, s, NULL) AS spot
    FROM (SELECT *, name || if(name || '-INDEX' IN (SELECT symbol FROM spots), '-INDEX', '-EQ') AS wanted
        FROM futures) AS f
    ASOF LEFT JOIN spots AS s ON s.symbol = wanted AND f.recv_ts >= s.recv_ts
)
SELECT tick_id, symbol, recv_ts, ltp, spot.symbol AS spot_symbol, spot.recv_ts AS spot_ts, spot.ltp AS spot_ltp,
    ltp - spot.ltp AS basis
FROM matched
