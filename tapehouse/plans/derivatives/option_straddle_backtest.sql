-- uses: fetched, sound_bars
WITH parsed AS (
    SELECT *, timezone('Asia/Kolkata', ts)::TIME AS clock, regexp_extract(
        symbol,
        '^NSE:(.+?)([23]\d(?:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC|[1-9OND][0-3]\d))'
            || '([1-9]\d*(?:\.\d+)?)[CP]E$',
        ['name', 'code', 'strike']
    ) AS part
    FROM fetched
    WHERE resolution = '1' AND is_sound
), bars AS (
    SELECT *, part.name AS underlying, symbol[:-3] AS stem, last_day(try_strptime(part.code, '%y%b')) AS month_end,
        coalesce(
            month_end - ((isodow(month_end) + 3) % 7)::INT,
            try_cast(concat('20', part.code[1:2], '-', strpos('123456789OND', part.code[3]), '-', part.code[4:5])
                AS DATE)
        ) AS expiry
    FROM parsed
    WHERE part.name <> '' AND clock >= '09:15:00' AND clock < '15:30:00' AND expiry >= trade_date
), entries AS (
    SELECT unnest(['09:30', '11:00', '13:00']) AS entry_time
), closes AS (
    SELECT symbol, ts, close FROM sound_bars WHERE symbol LIKE '%-EQ'
    UNION ALL
    SELECT symbol, ts, close FROM index_candles
    WHERE symbol LIKE '%-INDEX' AND isfinite(open + high + low + close + volume) AND low > 0 AND volume >= 0
        AND open BETWEEN low AND high AND close BETWEEN low AND high
), spots AS (
    SELECT regexp_extract(symbol, '^NSE:(.*)-(EQ|INDEX)$', 1) AS underlying,
        timezone('Asia/Kolkata', ts)::DATE AS trade_date, entry_time,
        arg_max(close, (symbol LIKE '%-INDEX', ts)) AS spot
    FROM closes JOIN entries ON timezone('Asia/Kolkata', ts)::TIME <= entry_time::TIME - INTERVAL 1 MINUTE
    GROUP BY ALL
), pairs AS (
    SELECT underlying, trade_date, entry_time, stem, expiry, part.strike::DOUBLE AS strike
    FROM bars JOIN entries ON clock < entry_time::TIME
    GROUP BY ALL HAVING count(DISTINCT symbol) = 2
), chosen AS (
    SELECT underlying, trade_date, entry_time,
        first(stem ORDER BY expiry, round(abs(strike - spot), 6), stem || 'CE') AS stem
    FROM pairs JOIN spots USING (underlying, trade_date, entry_time)
    GROUP BY ALL
), held AS (
    SELECT *, unnest([25, 50, 100]) AS stop_pct,
        first(open) OVER (PARTITION BY symbol, trade_date, entry_time ORDER BY ts) AS sell_price
    FROM bars JOIN chosen USING (underlying, trade_date, stem)
    WHERE clock >= entry_time::TIME
), legs AS (
    SELECT underlying, trade_date, entry_time, stop_pct, symbol, sell_price, bool_or(reaches) AS stopped,
        coalesce(first(greatest(stop, open) ORDER BY ts) FILTER (reaches), last(close ORDER BY ts)) AS buy_price
    FROM (SELECT *, sell_price * (1 + stop_pct / 100) AS stop, high >= stop - 0.000001 AS reaches FROM held)
    GROUP BY ALL
)
SELECT *, sell_price - buy_price AS pnl,
    sum(sell_price - buy_price) OVER (PARTITION BY underlying, entry_time, stop_pct ORDER BY trade_date) AS total_pnl
FROM legs
