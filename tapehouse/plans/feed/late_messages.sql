-- uses: typed_messages
SELECT symbol, trade_date, count(*) AS n_messages, sum(copies - 1)::BIGINT AS n_replays,
    count(field.exch_feed_time) AS n_timed, count(*) FILTER (behind > 0) AS n_late,
    max(behind) FILTER (behind > 0) AS max_behind_seconds
FROM (
    SELECT *, max(field.exch_feed_time) OVER (PARTITION BY symbol, trade_date ORDER BY seq) - field.exch_feed_time
        AS behind
    FROM typed_messages
    WHERE symbol <> '' AND type IN ('sf', 'dp', 'if')
)
GROUP BY ALL
