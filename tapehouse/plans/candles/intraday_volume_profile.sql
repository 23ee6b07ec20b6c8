-- uses: sound_bars
WITH shares AS (
    SELECT symbol, trade_date, slot::INT AS slot,
        sum(if(floor((epoch(local_ts::TIME) - 33300) / 900) = slot, volume, 0)) / sum(volume) AS share
    FROM sound_bars, range(25) AS slots (slot)
    WHERE in_session
    GROUP BY ALL
    HAVING sum(volume) > 0
)
SELECT symbol, slot, count(*) AS n_days, avg(share) AS mean_share, median(share) AS median_share FROM shares
GROUP BY ALL
