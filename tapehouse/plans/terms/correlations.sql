-- uses: daily_bars
WITH closes AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session FROM daily_bars
), moves AS (
    SELECT today.symbol, today.session, ln(today.close / eve.close) AS move
    FROM closes AS today JOIN closes AS eve ON eve.symbol = today.symbol AND eve.session = today.session - 1
)
SELECT a.symbol, b.symbol AS peer, corr(a.move, b.move) AS correlation, count(*) AS n_days
FROM moves AS a JOIN moves AS b ON a.session = b.session AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
