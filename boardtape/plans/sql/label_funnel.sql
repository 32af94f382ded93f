-- Each ticker's bars by the first rule that denies them a target.
WITH judged AS (
    SELECT ticker,
           CASE WHEN date - min(date) OVER (PARTITION BY ticker) <= 60 THEN 'too_young'
                WHEN coalesce(ohlc, 0) <= 0 THEN 'no_price'
                WHEN coalesce(two_wk_avg, 0) <= 0.00015 THEN 'inactive'
                WHEN coalesce(two_wk_vol, 0) <= 500 THEN 'thin'
                WHEN one_wk_avg IS NULL THEN 'no_week'
                ELSE 'labelled' END AS outcome
    FROM {{forward_averages}}
)
SELECT ticker, count(*) AS bars,
       count(*) FILTER (outcome = 'too_young') AS too_young,
       count(*) FILTER (outcome = 'no_price') AS no_price,
       count(*) FILTER (outcome = 'inactive') AS inactive,
       count(*) FILTER (outcome = 'thin') AS thin,
       count(*) FILTER (outcome = 'no_week') AS no_week,
       count(*) FILTER (outcome = 'labelled') AS labelled
FROM judged
GROUP BY ticker
