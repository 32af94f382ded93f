-- The later price rise of each eligible ticker-day.
SELECT ticker, date,
       CASE WHEN one_wk_avg IS NOT NULL THEN
           least(greatest((one_wk_avg - ohlc) / (ohlc * 4), 0), 1)
           + least(greatest((two_wk_avg - ohlc) / (ohlc * 2), 0), 1) / 2
       END AS target
FROM {{forward_averages}}
QUALIFY date - min(date) OVER (PARTITION BY ticker) > 60
    AND ohlc > 0 AND two_wk_avg > 0.00015 AND two_wk_vol > 500
