WITH covered AS (
    SELECT DISTINCT symbol, date_trunc('minute', timezone('Asia/Kolkata', ts)) AS minute, minute::DATE AS trade_date
    FROM stored_candles
    WHERE minute::TIME BETWEEN '09:15:00' AND '15:29:00'
), uncovered AS (
    SELECT symbol, trade_date + TIME '09:15:00' + to_minutes(n) AS minute, trade_date
    FROM (SELECT DISTINCT symbol, trade_date FROM covered), range(375) AS session (n)
    EXCEPT
    FROM covered
)
SELECT symbol, trade_date, timezone('Asia/Kolkata', min(minute)) AS gap_start,
    timezone('Asia/Kolkata', max(minute) + INTERVAL 1 MINUTE) AS gap_end, count(*)::INT AS n_minutes
FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY minute)) AS run FROM uncovered)
GROUP BY symbol, trade_date, run
