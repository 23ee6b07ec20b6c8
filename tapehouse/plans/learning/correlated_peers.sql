-- uses: correlations
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer))::INT AS place,
    peer, correlation, n_days
FROM correlations
QUALIFY place <= 5
