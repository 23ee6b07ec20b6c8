-- uses: ticks
WITH finite AS (
    SELECT tick_id, symbol,
        vol_traded_today < max(vol_traded_today) OVER (PARTITION BY symbol, trade_date ORDER BY tick_id) AS volume_fell,
        if(isfinite(COLUMNS('^(ltp|.*_ckt|.*_price\d?)$')), COLUMNS('^(ltp|.*_ckt|.*_price\d?)$'), NULL) AS "\1"
    FROM ticks
), books AS (
    SELECT *, [bid_price1, bid_price2, bid_price3, bid_price4, bid_price5] AS bids,
        [ask_price1, ask_price2, ask_price3, ask_price4, ask_price5] AS asks
    FROM finite
)
SELECT tick_id, symbol, [fault FOR fault IN [
    if(ltp IS NULL OR ltp <= 0, 'bad_ltp', NULL),
    if(ltp > 0 AND (ltp > high_price OR ltp < low_price), 'outside_day_range', NULL),
    if(ltp > 0 AND (upper_ckt > 0 AND ltp > upper_ckt OR ltp < lower_ckt), 'outside_limits', NULL),
    if(bid_price1 >= ask_price1 AND ask_price1 > 0, 'crossed_book', NULL),
    if(list_bool_or([
        bids[n] > 0 AND bids[n + 1] > 0 AND bids[n + 1] >= bids[n] OR asks[n] > 0 AND asks[n + 1] > 0
            AND asks[n + 1] <= asks[n]
        FOR n IN [1, 2, 3, 4]
    ]), 'misordered_book', NULL),
    if(volume_fell, 'volume_fell', NULL)
] IF fault IS NOT NULL] AS faults
FROM books
WHERE len(faults) > 0
