-- uses: messages
SELECT seq, symbol, type,
    CASE WHEN coalesce(symbol, '') = '' THEN 'drop' WHEN type = 'sf' THEN 'market'
        WHEN type = 'dp' THEN 'depth' ELSE 'drop' END
        AS equity_route,
    if(symbol LIKE '%-INDEX' AND coalesce(type, '') NOT IN ('cn', 'ful', 'sub'), 'index', equity_route)
        AS index_futures_route,
    CASE WHEN index_futures_route = 'drop' THEN NULL WHEN type = 'sf' THEN 'market'
        WHEN type = 'if' THEN 'index' ELSE type END
        AS routed_type
FROM messages
