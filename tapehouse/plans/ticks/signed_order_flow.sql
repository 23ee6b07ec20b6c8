-- uses: ticks
WITH used AS (
    SELECT *, lag(ltp) OVER day AS previous_ltp,
        vol_traded_today - max(vol_traded_today) OVER (day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS traded
    FROM ticks
    WHERE is_priced AND vol_traded_today IS NOT NULL
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY tick_id)
), sided AS (
    SELECT *, 0 < bid_price AND bid_price < ask_price AND isfinite(ask_price) AS is_quoted,
        last_value(nullif(previous_ltp, ltp) IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY tick_id)
            AS other_ltp,
        CASE
            WHEN is_quoted AND ltp >= ask_price THEN 'buy' WHEN is_quoted AND ltp <= bid_price THEN 'sell'
            WHEN ltp > other_ltp THEN 'buy' WHEN ltp < other_ltp THEN 'sell' ELSE 'unknown'
        END AS side
    FROM used
)
SELECT symbol, to_timestamp(epoch_us(recv_ts) // 300000000 * 300) AS period_start, count(*) AS n_trades,
    sum(if(side = 'buy', traded, 0))::BIGINT AS buy_volume, sum(if(side = 'sell', traded, 0))::BIGINT AS sell_volume,
    sum(if(side = 'unknown', traded, 0))::BIGINT AS unknown_volume
FROM sided
WHERE traded > 0
GROUP BY ALL
