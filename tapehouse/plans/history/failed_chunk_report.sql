-- uses: replies
SELECT response_id, symbol, range_from, range_to, status, code,
    list_sort(array(SELECT DISTINCT c.message FROM error_catalog AS c WHERE c.code = r.code AND c.message IS NOT NULL))
        AS catalog_messages,
    EXISTS (
        FROM replies AS later
        WHERE later.status = 'ok' AND later.response_id > r.response_id
            AND (later.symbol, later.resolution, later.date_format, later.range_from, later.range_to, later.cont_flag)
                = (r.symbol, r.resolution, r.date_format, r.range_from, r.range_to, r.cont_flag)
    ) AS recovered
FROM replies AS r
WHERE status <> 'ok'
