-- uses: listed, replies
WITH chunks AS (
    SELECT symbol, DATE '2015-03-06' + days::INT AS first_day, least(first_day + 99, DATE '2025-03-06') AS last_day
    FROM listed, generate_series(0, DATE '2025-03-06' - DATE '2015-03-06', 100) AS offsets (days)
    WHERE kind = 'equity'
)
SELECT c.symbol, first_day AS range_from, last_day AS range_to,
    CASE WHEN r.status = 'ok' THEN 'saved' WHEN r.status IS NULL THEN 'unanswered' ELSE 'failed' END AS status,
    response_id, n_candles
FROM chunks AS c
LEFT JOIN (FROM replies WHERE resolution = '1' AND date_format = '1' AND cont_flag = '1') AS r
    ON r.symbol = c.symbol AND r.range_from = first_day::VARCHAR AND r.range_to = last_day::VARCHAR
QUALIFY row_number() OVER (PARTITION BY c.symbol, first_day ORDER BY response_id DESC) = 1
