-- The runs of trading days on which a symbol has no bar, between two on which it has.
WITH days AS (
    SELECT DISTINCT symbol, timezone('Asia/Kolkata', ts)::DATE AS day FROM stored_candles
), steps AS (
    SELECT symbol, day AS seen, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS seen_next FROM days
)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS n_sessions
FROM steps JOIN (SELECT DISTINCT day FROM days) ON seen < day AND day < seen_next
GROUP BY symbol, seen
