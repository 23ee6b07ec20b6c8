-- uses: valid_trades, ticks, fetched, adjusted_bars
WITH positions AS (
    SELECT account_id, symbol, net * mid AS value
    FROM (SELECT account_id, symbol, sum(side * qty) AS net FROM valid_trades GROUP BY ALL HAVING net <> 0)
    LEFT JOIN (SELECT symbol, arg_max(mid, tick_id) AS mid FROM ticks WHERE is_two_sided GROUP BY ALL) USING (symbol)
), closes AS (
    SELECT symbol, timezone('Asia/Kolkata', ts)::DATE AS day, arg_max(close, ts) AS close
    FROM (
        SELECT symbol, ts, close FROM fetched WHERE resolution = 'D' AND is_sound AND symbol LIKE '%FUT'
        UNION ALL
        SELECT symbol, ts, close FROM adjusted_bars WHERE symbol NOT LIKE '%FUT'
    )
    GROUP BY ALL
), losses AS (
    SELECT account_id, day, -sum(value * gain) AS loss
    FROM positions
    JOIN (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS gain FROM closes) USING (symbol)
    GROUP BY ALL
    HAVING loss IS NOT NULL
), scenarios AS (
    SELECT account_id, count(*) AS n, ceil(n / 20)::INT AS k, list(loss ORDER BY loss DESC) AS worst
    FROM losses
    GROUP BY account_id
)
SELECT account_id, count(*) AS n_positions, count(*) - count(value) AS n_unpriced, coalesce(sum(value), 0) AS net_value,
    coalesce(max(n), 0) AS n_scenarios, max(worst[k]) AS value_at_risk, max(list_avg(worst[:k])) AS expected_shortfall
FROM positions LEFT JOIN scenarios USING (account_id)
GROUP BY account_id
