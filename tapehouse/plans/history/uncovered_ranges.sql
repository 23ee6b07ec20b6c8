-- uses: request_spans
WITH spans AS (
    SELECT symbol, status, first_micro // 60000000 AS opens, last_micro // 60000000 + 1 AS closes FROM request_spans
), pieces AS (
    SELECT symbol, edge AS opens, lead(edge) OVER (PARTITION BY symbol ORDER BY edge) AS closes
    FROM (SELECT symbol, opens AS edge FROM spans UNION SELECT symbol, closes FROM spans)
), uncovered AS (
    SELECT p.symbol, p.opens, p.closes
    FROM pieces AS p JOIN spans AS s ON s.symbol = p.symbol AND s.opens <= p.opens AND p.closes <= s.closes
    GROUP BY ALL
    HAVING NOT bool_or(s.status = 'ok')
)
SELECT symbol, to_timestamp(min(opens) * 60) AS gap_start, to_timestamp(max(closes) * 60) AS gap_end,
    max(closes) - min(opens) AS n_minutes
FROM (SELECT *, closes - sum(closes - opens) OVER (PARTITION BY symbol ORDER BY opens) AS run FROM uncovered)
GROUP BY symbol, run
