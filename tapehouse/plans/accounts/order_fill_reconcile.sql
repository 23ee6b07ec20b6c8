-- uses: valid_trades
WITH placed AS (
    SELECT account_id, id AS order_id, seq,
        if(json_type(doc, '$.status') = 'VARCHAR', doc ->> 'status', NULL) AS order_status,
        if(json_type(doc, '$.filledQty') LIKE '%BIGINT', doc ->> 'filledQty', NULL)::BIGINT AS filled_qty
    FROM current_events
    WHERE channel = 'OnOrders'
)
SELECT account_id, order_id, order_status, filled_qty, count(qty) AS n_trades,
    coalesce(sum(qty), 0)::BIGINT AS traded_qty,
    sum(qty * price) / sum(qty) AS mean_price,
    CASE WHEN seq IS NULL THEN 'unknown_order' WHEN filled_qty = traded_qty THEN 'matched' ELSE 'mismatch' END
        AS finding
FROM placed FULL JOIN (FROM valid_trades WHERE order_id IS NOT NULL) USING (account_id, order_id)
GROUP BY account_id, order_id, order_status, filled_qty, seq
