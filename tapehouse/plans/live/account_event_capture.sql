SELECT DISTINCT seq, lower(channel[3:]) AS book, account_id, recv_ts, payload
FROM account_events
WHERE channel IN ('OnOrders', 'OnTrades', 'OnPositions', 'OnGeneral')
