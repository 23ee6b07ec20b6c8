-- uses: fetched
SELECT symbol, count(*) AS n_versions, count(DISTINCT ts) AS n_bars, count(response_id) AS n_fetched, max(ts) AS last_ts
FROM (
    SELECT symbol, ts, response_id FROM fetched WHERE resolution = '1'
    UNION ALL
    SELECT symbol, ts, NULL FROM stored_candles
)
GROUP BY symbol
