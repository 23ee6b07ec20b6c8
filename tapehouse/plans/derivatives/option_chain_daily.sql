-- uses: fetched
WITH bars AS (
    SELECT *, regexp_extract(
        symbol,
        '^NSE:(.+?)([23]\d(?:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC|[1-9OND][0-3]\d))'
            || '([1-9]\d*(?:\.\d+)?)([CP]E)$',
        ['name', 'code', 'strike', 'side']
    ) AS part
    FROM fetched
    WHERE resolution = '1' AND is_sound
), chain AS (
    SELECT part.name AS underlying, part.code AS expiry_code, part.strike::DOUBLE AS strike, trade_date,
        last(close ORDER BY ts, symbol) FILTER (part.side = 'CE') AS call_close,
        sum(if(part.side = 'CE', volume, 0)) AS call_volume,
        last(close ORDER BY ts, symbol) FILTER (part.side = 'PE') AS put_close,
        sum(if(part.side = 'PE', volume, 0)) AS put_volume
    FROM bars
    WHERE part.name <> ''
    GROUP BY ALL
)
SELECT *, sum(put_volume) OVER expiry / nullif(sum(call_volume) OVER expiry, 0) AS put_call_ratio
FROM chain
WINDOW expiry AS (PARTITION BY underlying, expiry_code, trade_date)
