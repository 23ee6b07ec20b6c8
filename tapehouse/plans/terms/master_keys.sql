-- The distinct keys of each repaired master file. DuckDB tolerates trailing commas; the standard does not.
WITH trimmed AS (
    SELECT file_id, segment, regexp_replace(regexp_replace(body, '^\s+|\s+$', '', 'g'), ',$', '') AS text
    FROM symbol_masters
), braced AS (
    SELECT file_id, segment, if(starts_with(text, '{'), '', '{') || text || if(ends_with(text, '}'), '', '}') AS text
    FROM trimmed
), readable AS (
    SELECT file_id, segment, json_keys(doc) AS keys
    FROM (SELECT file_id, segment, unnest([text, text || '}']) AS doc FROM braced)
    WHERE json_valid(doc) AND NOT regexp_matches(regexp_replace(doc, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[}\]]')
)
SELECT file_id, segment, (row_number() OVER (PARTITION BY file_id ORDER BY min(place)) - 1)::INT AS pos, symbol
FROM (SELECT file_id, segment, unnest(keys) AS symbol, generate_subscripts(keys, 1) AS place FROM readable)
GROUP BY file_id, segment, symbol
