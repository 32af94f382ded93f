-- Each day's top ten, with the rank of the day before and the streak on top.
WITH daily AS (
    SELECT * FROM {{daily_sentiment}} WHERE ticker IS NOT NULL AND date IS NOT NULL
), leaders AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS streak
    FROM daily
    WHERE daily_ranking <= 10
)
SELECT l.date, l.ticker, l.posts, l.daily_ranking, daily.daily_ranking AS previous_ranking,
       row_number() OVER (PARTITION BY l.ticker, streak ORDER BY l.date) AS streak_days
FROM leaders AS l
LEFT JOIN daily ON daily.ticker = l.ticker AND daily.date = l.date - 1
