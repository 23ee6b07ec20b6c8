WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY symbol ORDER BY tick_id) AS is_new
    FROM (SELECT tick_id, symbol, recv_ts, ltp, row(*COLUMNS(* EXCLUDE (tick_id, recv_ts))) AS content
        FROM captured_ticks)
)
SELECT tick_id, symbol, id, recv_ts, timezone('Asia/Kolkata', recv_ts)::DATE AS trade_date, ltp,
    count(*) OVER (PARTITION BY symbol, id) AS n_copies
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY tick_id) AS id FROM marked)
QUALIFY is_new
