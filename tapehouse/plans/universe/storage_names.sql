-- uses: master_keys
WITH cleaned AS (
    SELECT DISTINCT symbol, regexp_replace(upper(symbol), '[^A-Za-z0-9]', '_', 'g') AS candle,
        regexp_replace(symbol, '[-:& ]', '_', 'g') AS tick
    FROM master_keys
    WHERE symbol <> ''
), names AS (
    SELECT symbol, replace(symbol, ':', '_') AS file_stem,
        left(if(regexp_matches(candle, '^[0-9]'), 'sym_', '') || candle, 63) AS candle_table,
        if(regexp_matches(tick, '^[\pL_]'), '', 'symbol_') || tick AS tick_table
    FROM cleaned
)
SELECT *, count(*) OVER (PARTITION BY file_stem) > 1 AS stem_shared,
    count(*) OVER (PARTITION BY candle_table) > 1 AS candle_shared,
    count(*) OVER (PARTITION BY lower(tick_table)) > 1 AS tick_shared
FROM names
