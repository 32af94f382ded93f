-- The target by rank band and tone.
SELECT CASE WHEN daily_ranking > 100 THEN '101+' WHEN daily_ranking > 10 THEN '11-100'
            WHEN daily_ranking > 1 THEN '2-10' WHEN daily_ranking = 1 THEN '1'
            ELSE 'none' END AS rank_band,
       ['negative', 'neutral', 'positive'][CAST(sign(sentiment_polarity) AS INTEGER) + 2] AS tone,
       count(*) AS ticker_days, avg(target) AS mean_target,
       count(*) FILTER (round(target, 6) >= 0.25) / count(*) AS run_share,
       avg(target) / nullif(sum(sum(target)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM {{daily_rows}}
WHERE target IS NOT NULL
GROUP BY 1, 2
