-- Every bar with its day's sentiment and rank.
SELECT ticker, date, coalesce(sentiment_polarity, 0) AS sentiment_polarity,
       coalesce(sentiment_subjectivity, 0) AS sentiment_subjectivity, coalesce(posts, 0) AS posts,
       daily_ranking, bars.* EXCLUDE (ticker, date)
FROM {{forward_averages}} AS bars
LEFT JOIN {{daily_sentiment}} USING (ticker, date)
