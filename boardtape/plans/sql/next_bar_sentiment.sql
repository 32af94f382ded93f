-- Sentiment per bar, with posts carried over from days without one.
WITH days AS (
    SELECT DISTINCT ticker, date FROM price_history
), credited AS (
    SELECT days.*, m.date AS posted, m.sentiment_polarity, m.sentiment_subjectivity
    FROM {{counted_messages}} AS m
    ASOF JOIN days ON m.ticker = days.ticker AND m.date <= days.date
)
SELECT ticker, date, coalesce(avg(sentiment_polarity), 0) AS sentiment_polarity,
       coalesce(avg(sentiment_subjectivity), 0) AS sentiment_subjectivity,
       count(posted) AS posts, count(*) FILTER (posted < date) AS carried_posts
FROM days
LEFT JOIN credited USING (ticker, date)
GROUP BY ticker, date
