-- uses: adjusted_bars
WITH signals AS (
    SELECT *, row_number() OVER rule >= slow AND avg(close) OVER (rule ROWS (fast - 1) PRECEDING)
        > 1.000000001 * avg(close) OVER (rule ROWS (slow - 1) PRECEDING) AS signal
    FROM adjusted_bars, unnest([5, 10, 20]) AS f (fast), unnest([50, 100, 200]) AS s (slow)
    WINDOW rule AS (PARTITION BY symbol, fast, slow ORDER BY ts)
), holdings AS (
    SELECT *, lag(signal, 1, false) OVER rule AS held, lag(signal, 2, false) OVER rule AS was_held,
        lag(close) OVER rule AS close_before
    FROM signals
    WINDOW rule AS (PARTITION BY symbol, fast, slow ORDER BY ts)
), valued AS (
    SELECT *, product(if(was_held, open / close_before, 1) * if(held = was_held, 1, 0.9995) * if(held, close / open, 1))
        OVER (PARTITION BY symbol, fast, slow ORDER BY ts) AS wealth
    FROM holdings
)
SELECT symbol, fast, slow, count(*) FILTER (held AND NOT was_held) AS n_buys, count(*) FILTER (held) AS n_held,
    arg_max(wealth, ts) AS final_wealth, max(1 - wealth / peak) AS max_drawdown
FROM (SELECT *, greatest(max(wealth) OVER (PARTITION BY symbol, fast, slow ORDER BY ts), 1) AS peak FROM valued)
GROUP BY ALL
