-- Bars rescaled by the confirmed reverse splits after them, with the target before and after.
WITH splits AS (
    FROM corporate_actions
    WHERE action_type = 'reverse_split'
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY recorded_at DESC, action_id DESC) = 1
        AND status = 'confirmed' AND split_ratio > 1 AND effective_date <= DATE '2021-12-15'
), factored AS (
    SELECT *, coalesce((
        SELECT product(split_ratio) FROM splits WHERE splits.ticker = bars.ticker AND effective_date > bars.date
    ), 1) AS factor
    FROM {{bar_metrics}} AS bars
), rescaled AS (
    SELECT ticker, date, factor AS split_factor, open * factor AS open, high * factor AS high,
           low * factor AS low, close * factor AS close, volume / factor AS volume,
           ohlc * factor AS ohlc, dollar_volume
    FROM factored
), averaged AS (
    SELECT *,
           avg(ohlc) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
           avg(ohlc) OVER (series ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
           avg(dollar_volume) OVER (series ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol,
           date - min(date) OVER series AS age
    FROM rescaled
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT averaged.* EXCLUDE (age), unadjusted.target AS old_target,
       CASE WHEN age > 60 AND ohlc > 0 AND two_wk_avg / split_factor > 0.00015 AND two_wk_vol > 500
                 AND one_wk_avg IS NOT NULL THEN
           least(greatest((one_wk_avg - ohlc) / (ohlc * 4), 0), 1)
           + least(greatest((two_wk_avg - ohlc) / (ohlc * 2), 0), 1) / 2
       END AS target
FROM averaged LEFT JOIN {{target_view}} AS unadjusted USING (ticker, date)
