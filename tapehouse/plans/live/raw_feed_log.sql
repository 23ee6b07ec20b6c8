-- uses: messages
SELECT seq, CASE
        WHEN symbol LIKE '%-INDEX' THEN 'index'
        WHEN symbol LIKE '%FUT' AND type IN ('sf', 'dp') THEN 'futures'
        WHEN symbol LIKE '%-EQ' AND type IN ('sf', 'dp') THEN 'equity'
    END AS trail, recv_ts, symbol, message
FROM messages
WHERE trail IS NOT NULL AND coalesce(type, '') NOT IN ('cn', 'ful', 'sub')
