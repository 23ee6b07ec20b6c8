-- uses: messages
SELECT date_trunc('minute', f.recv_ts) AS minute_ts, count(*) AS n_messages,
    count(*) FILTER (type IN ('sf', 'if')) AS n_quotes, count(*) FILTER (type = 'dp') AS n_depth,
    count(*) FILTER (type IN ('cn', 'ful', 'sub')) AS n_control, count(*) FILTER (doc IS NULL) AS n_broken,
    coalesce(sum(strlen(f.message)), 0)::BIGINT AS n_bytes
FROM feed_messages AS f JOIN messages USING (seq)
GROUP BY ALL
