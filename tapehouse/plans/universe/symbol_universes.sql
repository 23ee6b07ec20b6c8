-- uses: listed
SELECT symbol, kind, place,
    CASE kind WHEN 'index' THEN place WHEN 'future' THEN place + count(*) FILTER (kind = 'index') OVER () END
        AS feed_place
FROM listed
