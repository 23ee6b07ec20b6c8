-- uses: typed_messages
WITH asked AS (
    SELECT DISTINCT request_id, requested_at, trim(unnest(string_split(symbols, ',')), ' ') AS symbol
    FROM quote_requests
)
SELECT request_id, a.symbol, seq, recv_ts, field.ltp, field.bid_price, field.ask_price, field.vol_traded_today
FROM asked AS a
LEFT JOIN (FROM typed_messages WHERE type IN ('sf', 'if') AND field.ltp IS NOT NULL) AS q
    ON q.symbol = a.symbol AND recv_ts <= requested_at
WHERE a.symbol <> ''
QUALIFY row_number() OVER (PARTITION BY request_id, a.symbol ORDER BY seq DESC) = 1
