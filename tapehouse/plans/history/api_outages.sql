-- uses: log_errors
WITH marked AS (
    SELECT *, epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY endpoint ORDER BY ts)) > 60000 AS starts
    FROM log_errors
    WHERE endpoint IS NOT NULL AND ts IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY endpoint ORDER BY ts) AS burst FROM marked
)
SELECT endpoint, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_errors, count(DISTINCT task) AS n_tasks,
    first(error ORDER BY frequency DESC, error) FILTER (error IS NOT NULL) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY endpoint, burst, error) AS frequency FROM bursts)
GROUP BY endpoint, burst
HAVING count(*) >= 5
