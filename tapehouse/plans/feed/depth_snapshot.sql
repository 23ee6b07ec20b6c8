-- uses: typed_messages
WITH newest AS (
    FROM typed_messages WHERE symbol <> '' QUALIFY seq = max(seq) OVER (PARTITION BY symbol, type)
)
SELECT d.symbol, side, depth_level::INT AS depth_level, d.seq,
    try_cast(json_extract(d.doc, side || '_price' || depth_level)::VARCHAR AS DOUBLE) AS price,
    try_cast(json_extract(d.doc, side || '_size' || depth_level)::VARCHAR AS INT) AS size,
    try_cast(json_extract(d.doc, side || '_order' || depth_level)::VARCHAR AS INT) AS n_orders,
    q.field.open_price, q.field.high_price, q.field.low_price, q.field.ltp, q.field.vol_traded_today
FROM newest AS d LEFT JOIN newest AS q ON q.symbol = d.symbol AND q.type = 'sf',
    unnest(['bid', 'ask']) AS sides (side), generate_series(1, 5) AS levels (depth_level)
WHERE d.type = 'dp'
