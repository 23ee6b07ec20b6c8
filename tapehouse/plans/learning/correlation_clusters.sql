-- uses: correlations
WITH RECURSIVE links AS (
    FROM correlations WHERE correlation >= 0.7
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM daily_bars
    UNION
    SELECT r.symbol, l.peer FROM reach AS r JOIN links AS l ON l.symbol = r.member
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach
GROUP BY symbol
