-- uses: master_keys
SELECT symbol, kind,
    row_number() OVER (PARTITION BY kind ORDER BY if(kind = 'option', NULL, min([file_id, pos])), symbol) AS place
FROM (
    SELECT *, CASE
        WHEN segment = 'CM' AND symbol LIKE '%-EQ' THEN 'equity'
        WHEN segment = 'CM' AND symbol LIKE '%-INDEX' THEN 'index'
        WHEN segment = 'FO' AND symbol LIKE '%FUT' THEN 'future'
        WHEN segment = 'FO' AND (symbol LIKE 'NSE:%CE' OR symbol LIKE 'NSE:%PE') THEN 'option'
    END AS kind
    FROM master_keys
)
WHERE kind IS NOT NULL
GROUP BY symbol, kind
