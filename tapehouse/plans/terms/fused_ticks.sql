-- uses: typed_messages
-- Walks every symbol's messages one at a time, holding the keys of its pending record.
WITH RECURSIVE routed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS n
    FROM (
        SELECT *, CASE
            WHEN symbol LIKE '%-EQ' AND type IN ('sf', 'dp') THEN 'equity'
            WHEN symbol LIKE '%FUT' AND type IN ('sf', 'dp') THEN 'future'
            WHEN symbol LIKE '%-INDEX' AND coalesce(type, '') NOT IN ('cn', 'ful', 'sub') THEN 'index'
        END AS kind
        FROM typed_messages
    )
    WHERE kind IS NOT NULL
), walk AS (
    SELECT DISTINCT symbol, 0::BIGINT AS n, 0::BIGINT AS id, []::VARCHAR[] AS held, true AS closes FROM routed
    UNION ALL
    SELECT symbol, n, id, held, CASE kind
        WHEN 'equity' THEN list_has_any(held, ['ltp', 'vol_traded_today', 'last_traded_time'])
            AND list_has_any(held, ['bid_price1', 'ask_price1', 'bid_size1'])
        WHEN 'index' THEN list_has_all(held, ['ltp', 'prev_close_price', 'ch', 'chp'])
        ELSE type = 'sf' AND list_has_all(held, [
            'ltp', 'vol_traded_today', 'last_traded_time', 'bid_price', 'ask_price', 'bid_size', 'ask_size',
            'last_traded_qty'
        ])
    END
    FROM (
        SELECT m.symbol, m.n, m.kind, m.type, w.id + w.closes::INT AS id,
            list_distinct(list_concat(if(w.closes, [], w.held), m.keys)) AS held
        FROM walk AS w JOIN routed AS m ON m.symbol = w.symbol AND m.n = w.n + 1
    )
), members AS (
    SELECT kind, symbol, id, seq, recv_ts, keys, field.*,
        if(kind = 'equity', type, CASE type WHEN 'sf' THEN 'market' WHEN 'if' THEN 'index' ELSE type END) AS type
    FROM routed JOIN walk USING (symbol, n)
    QUALIFY bool_or(closes) OVER (PARTITION BY symbol, id)
)
SELECT kind, symbol, id, min(seq) AS first_seq, count(*) AS n_messages, max(seq) AS seq,
    arg_max(recv_ts, seq) AS recv_ts,
    arg_max_null(ltp, seq) FILTER ('ltp' IN keys) AS ltp,
    arg_max_null(vol_traded_today, seq) FILTER ('vol_traded_today' IN keys) AS vol_traded_today,
    arg_max_null(last_traded_time, seq) FILTER ('last_traded_time' IN keys) AS last_traded_time,
    arg_max_null(exch_feed_time, seq) FILTER ('exch_feed_time' IN keys) AS exch_feed_time,
    arg_max_null(bid_size, seq) FILTER ('bid_size' IN keys) AS bid_size,
    arg_max_null(ask_size, seq) FILTER ('ask_size' IN keys) AS ask_size,
    arg_max_null(bid_price, seq) FILTER ('bid_price' IN keys) AS bid_price,
    arg_max_null(ask_price, seq) FILTER ('ask_price' IN keys) AS ask_price,
    arg_max_null(last_traded_qty, seq) FILTER ('last_traded_qty' IN keys) AS last_traded_qty,
    arg_max_null(tot_buy_qty, seq) FILTER ('tot_buy_qty' IN keys) AS tot_buy_qty,
    arg_max_null(tot_sell_qty, seq) FILTER ('tot_sell_qty' IN keys) AS tot_sell_qty,
    arg_max_null(avg_trade_price, seq) FILTER ('avg_trade_price' IN keys) AS avg_trade_price,
    arg_max_null(low_price, seq) FILTER ('low_price' IN keys) AS low_price,
    arg_max_null(high_price, seq) FILTER ('high_price' IN keys) AS high_price,
    arg_max_null(lower_ckt, seq) FILTER ('lower_ckt' IN keys) AS lower_ckt,
    arg_max_null(upper_ckt, seq) FILTER ('upper_ckt' IN keys) AS upper_ckt,
    arg_max_null(open_price, seq) FILTER ('open_price' IN keys) AS open_price,
    arg_max_null(prev_close_price, seq) FILTER ('prev_close_price' IN keys) AS prev_close_price,
    arg_max_null(ch, seq) FILTER ('ch' IN keys) AS ch,
    arg_max_null(chp, seq) FILTER ('chp' IN keys) AS chp,
    arg_max_null(bid_price1, seq) FILTER ('bid_price1' IN keys) AS bid_price1,
    arg_max_null(bid_price2, seq) FILTER ('bid_price2' IN keys) AS bid_price2,
    arg_max_null(bid_price3, seq) FILTER ('bid_price3' IN keys) AS bid_price3,
    arg_max_null(bid_price4, seq) FILTER ('bid_price4' IN keys) AS bid_price4,
    arg_max_null(bid_price5, seq) FILTER ('bid_price5' IN keys) AS bid_price5,
    arg_max_null(ask_price1, seq) FILTER ('ask_price1' IN keys) AS ask_price1,
    arg_max_null(ask_price2, seq) FILTER ('ask_price2' IN keys) AS ask_price2,
    arg_max_null(ask_price3, seq) FILTER ('ask_price3' IN keys) AS ask_price3,
    arg_max_null(ask_price4, seq) FILTER ('ask_price4' IN keys) AS ask_price4,
    arg_max_null(ask_price5, seq) FILTER ('ask_price5' IN keys) AS ask_price5,
    arg_max_null(bid_size1, seq) FILTER ('bid_size1' IN keys) AS bid_size1,
    arg_max_null(bid_size2, seq) FILTER ('bid_size2' IN keys) AS bid_size2,
    arg_max_null(bid_size3, seq) FILTER ('bid_size3' IN keys) AS bid_size3,
    arg_max_null(bid_size4, seq) FILTER ('bid_size4' IN keys) AS bid_size4,
    arg_max_null(bid_size5, seq) FILTER ('bid_size5' IN keys) AS bid_size5,
    arg_max_null(ask_size1, seq) FILTER ('ask_size1' IN keys) AS ask_size1,
    arg_max_null(ask_size2, seq) FILTER ('ask_size2' IN keys) AS ask_size2,
    arg_max_null(ask_size3, seq) FILTER ('ask_size3' IN keys) AS ask_size3,
    arg_max_null(ask_size4, seq) FILTER ('ask_size4' IN keys) AS ask_size4,
    arg_max_null(ask_size5, seq) FILTER ('ask_size5' IN keys) AS ask_size5,
    arg_max_null(bid_order1, seq) FILTER ('bid_order1' IN keys) AS bid_order1,
    arg_max_null(bid_order2, seq) FILTER ('bid_order2' IN keys) AS bid_order2,
    arg_max_null(bid_order3, seq) FILTER ('bid_order3' IN keys) AS bid_order3,
    arg_max_null(bid_order4, seq) FILTER ('bid_order4' IN keys) AS bid_order4,
    arg_max_null(bid_order5, seq) FILTER ('bid_order5' IN keys) AS bid_order5,
    arg_max_null(ask_order1, seq) FILTER ('ask_order1' IN keys) AS ask_order1,
    arg_max_null(ask_order2, seq) FILTER ('ask_order2' IN keys) AS ask_order2,
    arg_max_null(ask_order3, seq) FILTER ('ask_order3' IN keys) AS ask_order3,
    arg_max_null(ask_order4, seq) FILTER ('ask_order4' IN keys) AS ask_order4,
    arg_max_null(ask_order5, seq) FILTER ('ask_order5' IN keys) AS ask_order5,
    arg_max_null(type, seq) FILTER ('type' IN keys) AS type
FROM members
GROUP BY kind, symbol, id
