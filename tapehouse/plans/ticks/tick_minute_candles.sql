-- uses: ticks
WITH reports AS (
    SELECT symbol, trade_date, last_traded_time, vol_traded_today AS total, tick_id, ltp, last_traded_qty
    FROM ticks
    WHERE is_priced AND vol_traded_today > 0 AND abs(epoch(recv_ts) - last_traded_time) <= 86400
        AND (isfinite(high_price) AND ltp > high_price OR isfinite(low_price) AND ltp < low_price
            OR upper_ckt > 0 AND ltp > upper_ckt OR isfinite(lower_ckt) AND ltp < lower_ckt) IS NOT TRUE
    QUALIFY tick_id = min(tick_id) OVER (PARTITION BY symbol, trade_date, last_traded_time, vol_traded_today)
), witnessed AS (
    SELECT *, coalesce(list(total) OVER (day ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING), []) AS later
    FROM reports
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY last_traded_time, tick_id)
), trades AS (
    SELECT *, max(total) OVER (day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM witnessed
    WHERE 2 * len([other FOR other IN later IF other < total]) <= len(later)
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY last_traded_time, tick_id)
)
SELECT symbol, to_timestamp(last_traded_time // 60 * 60) AS ts, first(ltp ORDER BY total) AS open,
    max(ltp) AS high, min(ltp) AS low, last(ltp ORDER BY total) AS close,
    sum(if(earlier IS NULL, coalesce(last_traded_qty, 0), total - earlier))::DOUBLE AS volume
FROM trades
WHERE earlier IS NULL OR total > earlier
GROUP BY ALL
