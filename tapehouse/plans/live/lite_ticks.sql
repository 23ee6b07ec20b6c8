-- uses: typed_messages
SELECT seq, symbol, recv_ts, field.ltp FROM typed_messages
WHERE symbol <> '' AND type IN ('sf', 'if') AND field.ltp IS NOT NULL
