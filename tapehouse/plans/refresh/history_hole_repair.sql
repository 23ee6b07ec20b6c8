-- uses: holes, listed, fetched
SELECT h.*, count(DISTINCT trade_date) AS sessions_filled, count(ts) AS bars_added
FROM holes AS h
LEFT JOIN (FROM fetched WHERE resolution = '1') AS f
    ON f.symbol = h.symbol AND trade_date BETWEEN first_missing AND last_missing
WHERE h.symbol IN (SELECT symbol FROM listed WHERE kind = 'equity')
GROUP BY ALL
