-- uses: ticks
SELECT symbol, trade_date, count(*) AS n_ticks, sum(weight) AS quoted_seconds,
    sum(weight * 10000 * (ask_price1 - bid_price1) / mid) / nullif(quoted_seconds, 0) AS spread_bps,
    sum(weight * units) / nullif(quoted_seconds, 0) AS book_size,
    sum(weight * bid_size1 / (bid_size1::BIGINT + ask_size1)) / nullif(quoted_seconds, 0) AS bid_share
FROM (
    SELECT *, list_sum([*COLUMNS('_size\d')]) AS units,
        coalesce(epoch_us(lead(recv_ts) OVER day) - epoch_us(recv_ts), 0) / 1e6 AS weight
    FROM ticks
    WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY recv_ts, tick_id)
)
WHERE is_two_sided
GROUP BY symbol, trade_date
