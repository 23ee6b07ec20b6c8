-- uses: replies
SELECT DISTINCT ON (symbol, resolution, date_format, range_from, range_to, cont_flag)
    symbol, resolution, date_format, range_from, range_to, cont_flag, calls, response_id, status, n_candles
FROM (
    SELECT *, (row_number() OVER request)::INT AS calls
    FROM replies
    WINDOW request AS (PARTITION BY symbol, resolution, date_format, range_from, range_to,
        cont_flag ORDER BY response_id)
    QUALIFY status <> 'auth_error' OR lead(response_id) OVER request IS NULL
)
ORDER BY calls
