-- uses: typed_messages
SELECT seq, symbol, recv_ts, ltp,
    lag(new_state, 1, 'inside') OVER (PARTITION BY symbol, trade_date ORDER BY seq) AS old_state, new_state
FROM (
    SELECT *, CASE WHEN ltp >= upper_ckt THEN 'upper' WHEN ltp <= lower_ckt THEN 'lower' ELSE 'inside' END AS new_state
    FROM (SELECT *, field.* FROM typed_messages)
    WHERE type = 'sf' AND symbol <> '' AND ltp > 0 AND 0 < lower_ckt AND lower_ckt < upper_ckt
)
QUALIFY old_state <> new_state
