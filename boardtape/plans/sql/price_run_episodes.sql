-- Unbroken series of bars with a target of 0.25 or more.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar FROM {{daily_rows}}
), running AS (
    SELECT *, bar - row_number() OVER (PARTITION BY ticker ORDER BY date) AS episode
    FROM numbered
    WHERE round(target, 6) >= 0.25
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       max(target) AS peak_target, CAST(sum(posts) AS BIGINT) AS posts,
       min(daily_ranking) AS best_ranking
FROM running
GROUP BY ticker, episode
