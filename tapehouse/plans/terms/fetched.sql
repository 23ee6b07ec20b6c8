-- uses: entries
SELECT *, timezone('Asia/Kolkata', ts)::DATE AS trade_date,
    isfinite(open + high + low + close + volume) AND low > 0 AND volume >= 0
        AND open BETWEEN low AND high AND close BETWEEN low AND high AS is_sound
FROM entries
QUALIFY row_number() OVER (PARTITION BY symbol, resolution, ts ORDER BY response_id DESC, pos DESC) = 1
