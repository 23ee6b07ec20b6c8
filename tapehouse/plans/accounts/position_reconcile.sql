-- uses: valid_trades
SELECT account_id, symbol, product, sum(reported)::BIGINT AS reported_qty, sum(traded)::BIGINT AS traded_qty,
    CASE WHEN reported_qty IS NULL THEN 'unreported' WHEN reported_qty = traded_qty THEN 'matched' ELSE 'mismatch' END
        AS finding
FROM (
    SELECT account_id, doc ->> 'symbol' AS symbol, doc ->> 'productType' AS product,
        try_cast((doc -> 'netQty')::VARCHAR AS BIGINT) AS reported, 0 AS traded
    FROM current_events
    WHERE channel = 'OnPositions' AND symbol <> ''
    UNION ALL
    SELECT account_id, symbol, product, NULL, side * qty FROM valid_trades
)
GROUP BY account_id, symbol, product
