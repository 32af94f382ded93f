-- Returns from five bars before a spike in posts to ten after.
WITH bars AS (
    SELECT ticker, date, ohlc, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar
    FROM {{bar_metrics}}
    WHERE ohlc > 0
), bases AS (
    SELECT bars.*
    FROM {{post_spikes}} AS spikes
    ASOF JOIN bars ON spikes.ticker = bars.ticker AND spikes.date <= bars.date
    WHERE bars.date - spikes.date <= 7
)
SELECT CAST(bars.bar - bases.bar AS INTEGER) AS bar_offset, count(*) AS event_count,
       avg(bars.ohlc / bases.ohlc - 1) AS mean_return,
       median(bars.ohlc / bases.ohlc - 1) AS median_return
FROM bases
JOIN bars ON bars.ticker = bases.ticker AND bars.bar - bases.bar BETWEEN -5 AND 10
GROUP BY 1
