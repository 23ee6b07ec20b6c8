-- uses: valid_trades
-- Follows every single unit: the nth bought is closed by the nth sold.
WITH units AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, symbol, side ORDER BY first_seq) AS unit_no
    FROM (SELECT *, unnest(range(qty)) FROM valid_trades)
)
SELECT account_id, symbol, count(DISTINCT trade_id) AS n_trades, count(*) FILTER (is_closed) // 2 AS closed_qty,
    fsum(if(is_closed, -side * price, 0)) AS realized_pnl, sum(side)::BIGINT AS open_qty,
    avg(price) FILTER (NOT is_closed) AS open_price
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, symbol, unit_no) = 2 AS is_closed FROM units)
GROUP BY ALL
