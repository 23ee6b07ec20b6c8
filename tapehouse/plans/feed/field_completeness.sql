-- uses: messages
WITH gates (gate, suffix, types, needs) AS (
    VALUES
        ('equity', '-EQ', ['sf', 'dp', 'if'],
            ['ltp', 'vol_traded_today', 'last_traded_time', 'bid_price1', 'ask_price1', 'bid_size1']),
        ('index', '-INDEX', ['sf', 'dp', 'if'], ['ltp', 'prev_close_price', 'ch', 'chp']),
        ('future_market', 'FUT', ['sf'],
            ['ltp', 'vol_traded_today', 'last_traded_time', 'bid_price', 'ask_price', 'bid_size', 'ask_size',
                'last_traded_qty']),
        ('future_depth', 'FUT', ['dp'], ['bid_price1', 'ask_price1', 'bid_size1', 'ask_size1'])
)
SELECT seq, symbol, gate,
    if(gate = 'equity', list_has_any(keys, needs[1:3]) AND list_has_any(keys, needs[4:6]), list_has_all(keys, needs))
        AS passes,
    [key FOR key IN needs IF NOT list_contains(keys, key)] AS missing_keys
FROM messages JOIN gates ON ends_with(symbol, suffix) AND list_contains(types, type)
