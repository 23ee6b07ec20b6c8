-- uses: replies, request_spans
WITH outcomes AS (
    SELECT symbol, resolution, date_format, range_from, range_to, cont_flag,
        coalesce(arg_min(status, response_id) FILTER (status <> 'auth_error') = 'ok', false) AS finished,
        min(response_id) AS response_id
    FROM replies WHERE resolution = '1' GROUP BY ALL
), spans AS (
    SELECT outcomes.*, first_micro // 1000000 AS first_second, last_micro // 1000000 AS last_second
    FROM outcomes LEFT JOIN request_spans USING (response_id)
), served AS (
    FROM spans WHERE finished
), probes AS (
    -- If any second of a range was not served, then its first one or one just after a served range was not.
    SELECT response_id, symbol, cont_flag, first_second AS second FROM spans WHERE NOT finished
    UNION
    SELECT spans.response_id, symbol, cont_flag, served.last_second + 1
    FROM spans JOIN served USING (symbol, cont_flag)
    WHERE NOT spans.finished AND served.last_second + 1 BETWEEN spans.first_second AND spans.last_second
), owed AS (
    SELECT response_id FROM probes ANTI JOIN served
        ON probes.symbol = served.symbol AND probes.cont_flag = served.cont_flag
            AND second BETWEEN first_second AND last_second
)
SELECT symbol, resolution, date_format, range_from, range_to, cont_flag,
    CASE WHEN finished THEN 'served' WHEN response_id IN (FROM owed) THEN 'open' ELSE 'superseded' END AS status
FROM spans
