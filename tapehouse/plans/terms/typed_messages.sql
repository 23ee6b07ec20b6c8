-- uses: messages
-- A value is cast from its JSON text, in which a string still has its quotes and so is no number.
SELECT *, {
    ltp: try_cast((doc -> 'ltp')::VARCHAR AS DOUBLE),
    vol_traded_today: try_cast((doc -> 'vol_traded_today')::VARCHAR AS BIGINT),
    last_traded_time: try_cast((doc -> 'last_traded_time')::VARCHAR AS BIGINT),
    exch_feed_time: try_cast((doc -> 'exch_feed_time')::VARCHAR AS BIGINT),
    bid_size: try_cast((doc -> 'bid_size')::VARCHAR AS INT),
    ask_size: try_cast((doc -> 'ask_size')::VARCHAR AS INT),
    bid_price: try_cast((doc -> 'bid_price')::VARCHAR AS DOUBLE),
    ask_price: try_cast((doc -> 'ask_price')::VARCHAR AS DOUBLE),
    last_traded_qty: try_cast((doc -> 'last_traded_qty')::VARCHAR AS INT),
    tot_buy_qty: try_cast((doc -> 'tot_buy_qty')::VARCHAR AS BIGINT),
    tot_sell_qty: try_cast((doc -> 'tot_sell_qty')::VARCHAR AS BIGINT),
    avg_trade_price: try_cast((doc -> 'avg_trade_price')::VARCHAR AS DOUBLE),
    low_price: try_cast((doc -> 'low_price')::VARCHAR AS DOUBLE),
    high_price: try_cast((doc -> 'high_price')::VARCHAR AS DOUBLE),
    lower_ckt: try_cast((doc -> 'lower_ckt')::VARCHAR AS DOUBLE),
    upper_ckt: try_cast((doc -> 'upper_ckt')::VARCHAR AS DOUBLE),
    open_price: try_cast((doc -> 'open_price')::VARCHAR AS DOUBLE),
    prev_close_price: try_cast((doc -> 'prev_close_price')::VARCHAR AS DOUBLE),
    ch: try_cast((doc -> 'ch')::VARCHAR AS DOUBLE),
    chp: try_cast((doc -> 'chp')::VARCHAR AS DOUBLE),
    bid_price1: try_cast((doc -> 'bid_price1')::VARCHAR AS DOUBLE),
    bid_price2: try_cast((doc -> 'bid_price2')::VARCHAR AS DOUBLE),
    bid_price3: try_cast((doc -> 'bid_price3')::VARCHAR AS DOUBLE),
    bid_price4: try_cast((doc -> 'bid_price4')::VARCHAR AS DOUBLE),
    bid_price5: try_cast((doc -> 'bid_price5')::VARCHAR AS DOUBLE),
    ask_price1: try_cast((doc -> 'ask_price1')::VARCHAR AS DOUBLE),
    ask_price2: try_cast((doc -> 'ask_price2')::VARCHAR AS DOUBLE),
    ask_price3: try_cast((doc -> 'ask_price3')::VARCHAR AS DOUBLE),
    ask_price4: try_cast((doc -> 'ask_price4')::VARCHAR AS DOUBLE),
    ask_price5: try_cast((doc -> 'ask_price5')::VARCHAR AS DOUBLE),
    bid_size1: try_cast((doc -> 'bid_size1')::VARCHAR AS INT),
    bid_size2: try_cast((doc -> 'bid_size2')::VARCHAR AS INT),
    bid_size3: try_cast((doc -> 'bid_size3')::VARCHAR AS INT),
    bid_size4: try_cast((doc -> 'bid_size4')::VARCHAR AS INT),
    bid_size5: try_cast((doc -> 'bid_size5')::VARCHAR AS INT),
    ask_size1: try_cast((doc -> 'ask_size1')::VARCHAR AS INT),
    ask_size2: try_cast((doc -> 'ask_size2')::VARCHAR AS INT),
    ask_size3: try_cast((doc -> 'ask_size3')::VARCHAR AS INT),
    ask_size4: try_cast((doc -> 'ask_size4')::VARCHAR AS INT),
    ask_size5: try_cast((doc -> 'ask_size5')::VARCHAR AS INT),
    bid_order1: try_cast((doc -> 'bid_order1')::VARCHAR AS INT),
    bid_order2: try_cast((doc -> 'bid_order2')::VARCHAR AS INT),
    bid_order3: try_cast((doc -> 'bid_order3')::VARCHAR AS INT),
    bid_order4: try_cast((doc -> 'bid_order4')::VARCHAR AS INT),
    bid_order5: try_cast((doc -> 'bid_order5')::VARCHAR AS INT),
    ask_order1: try_cast((doc -> 'ask_order1')::VARCHAR AS INT),
    ask_order2: try_cast((doc -> 'ask_order2')::VARCHAR AS INT),
    ask_order3: try_cast((doc -> 'ask_order3')::VARCHAR AS INT),
    ask_order4: try_cast((doc -> 'ask_order4')::VARCHAR AS INT),
    ask_order5: try_cast((doc -> 'ask_order5')::VARCHAR AS INT)
} AS field
FROM messages
WHERE doc IS NOT NULL
