-- uses: replies
SELECT response_id, pos::INT AS pos, symbol, resolution, to_timestamp((entry ->> 0)::BIGINT) AS ts,
    (entry ->> 1)::DOUBLE AS open, (entry ->> 2)::DOUBLE AS high, (entry ->> 3)::DOUBLE AS low,
    (entry ->> 4)::DOUBLE AS close, (entry ->> 5)::DOUBLE AS volume
FROM (
    SELECT response_id, symbol, resolution, unnest(candles) AS entry, generate_subscripts(candles, 1) - 1 AS pos
    FROM (SELECT *, json_extract(doc, '$.candles[*]') AS candles FROM replies WHERE status = 'ok')
)
WHERE regexp_full_match(array_to_string(json_type(entry, '$[*]'), ' '), 'U?BIGINT( (U?BIGINT|DOUBLE|NULL)){5}')
