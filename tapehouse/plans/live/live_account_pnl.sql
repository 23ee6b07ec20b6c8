-- uses: valid_trades, current_events, ticks
WITH trades AS (
    SELECT valid.*, seq, recv_ts
    FROM valid_trades AS valid JOIN current_events AS latest
        ON channel = 'OnTrades' AND latest.account_id = valid.account_id AND id = trade_id
), mids AS (
    SELECT symbol, recv_ts, arg_max(mid, tick_id) AS mid FROM ticks WHERE is_two_sided GROUP BY ALL
), marks AS (
    SELECT DISTINCT date_trunc('minute', recv_ts) + INTERVAL 1 MINUTE AS ts
    FROM (SELECT recv_ts FROM trades UNION ALL SELECT recv_ts FROM mids)
), holdings AS (
    SELECT account_id, symbol, ts, sum(side * qty) AS units, sum(side * qty * price) AS cost,
        arg_max(price, (recv_ts, seq)) AS price
    FROM trades JOIN marks ON recv_ts < ts
    GROUP BY ALL
), totals AS (
    SELECT account_id, ts, count_if(units <> 0)::INT AS n_positions, sum(abs(units * coalesce(mid, price))) AS exposure,
        sum(units * coalesce(mid, price)) - sum(cost) AS pnl
    FROM holdings ASOF LEFT JOIN mids ON holdings.symbol = mids.symbol AND ts > mids.recv_ts
    GROUP BY ALL
)
SELECT account_id, ts, n_positions, round(exposure, 4) AS exposure, round(pnl, 4) AS pnl,
    round(greatest(0, max(totals.pnl) OVER (PARTITION BY account_id ORDER BY ts)) - totals.pnl, 4) AS drawdown
FROM totals
