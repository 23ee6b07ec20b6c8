-- uses: replies
-- The one-minute replies with readable bounds, as inclusive epoch microseconds.
SELECT * FROM (
    SELECT *, try_cast(range_from AS BIGINT) * 1000000 AS first_micro,
        try_cast(range_to AS BIGINT) * 1000000 AS last_micro
    FROM replies
    WHERE date_format = '0' AND regexp_full_match(range_from || ' ' || range_to, '-?\d+ -?\d+')
    UNION ALL
    SELECT *, epoch_us(timezone('Asia/Kolkata', try_cast(range_from AS TIMESTAMP))),
        epoch_us(timezone('Asia/Kolkata', try_cast(range_to AS TIMESTAMP) + INTERVAL 1 DAY)) - 1
    FROM replies
    WHERE date_format = '1' AND regexp_full_match(range_from || ' ' || range_to, '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
)
WHERE resolution = '1' AND first_micro <= last_micro
