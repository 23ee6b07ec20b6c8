-- uses: daily_bars
SELECT * FROM daily_bars
