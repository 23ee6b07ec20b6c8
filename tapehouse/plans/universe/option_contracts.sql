-- uses: listed
WITH parts AS (
    SELECT symbol, split_part(symbol, ':', 2) AS body, regexp_extract(
        symbol,
        '^NSE:(.+?)([23]\d(?:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC|[1-9OND][0-3]\d))'
            || '([1-9]\d*(?:\.\d+)?)[CP]E$',
        ['name', 'code', 'strike']
    ) AS part
    FROM listed
    WHERE kind = 'option'
), dated AS (
    SELECT *, last_day(try_strptime(part.code, '%y%b')) AS month_end,
        try_cast(concat('20', part.code[1:2], '-', strpos('123456789OND', part.code[3]), '-', part.code[4:5]) AS DATE)
            AS day
    FROM parts
)
SELECT symbol, part.name <> '' AS parsed, nullif(part.name, '') AS underlying, nullif(part.code, '') AS expiry_code,
    coalesce(month_end - ((isodow(month_end) + 3) % 7)::INT, day) AS expiry_date,
    try_cast(part.strike AS DOUBLE) AS strike, right(symbol, 2) AS side,
    regexp_replace(body[1:5], '\PL', '', 'g') AS slice_name, body[6:10] AS slice_expiry, body[11:-3] AS slice_strike
FROM dated
