-- Every column of a bar, with its forward averages.
SELECT *,
       avg(ohlc) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
       avg(ohlc) OVER (series ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
       avg(dollar_volume) OVER (series ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol
FROM {{bar_metrics}}
WINDOW series AS (PARTITION BY ticker ORDER BY date)
