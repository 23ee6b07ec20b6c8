-- uses: log_errors
SELECT endpoint, task, error, count(*) AS n_errors, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_errors
GROUP BY ALL
