-- uses: typed_messages
SELECT symbol, to_timestamp((epoch_us(recv_ts) // 60000000 - back) * 60) AS period_start,
    min(field.ltp) AS low, max(field.ltp) AS high, count(*) AS n_quotes
FROM typed_messages, range(5) AS minutes (back)
WHERE symbol <> '' AND type IN ('sf', 'if') AND field.ltp > 0
GROUP BY ALL
HAVING 200 * (round(high * 100) - round(low * 100)) >= round(low * 100)
