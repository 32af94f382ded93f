-- Ticker-days with five or more posts and four times the mean of the 30 days before.
WITH daily AS (SELECT * FROM {{daily_sentiment}} WHERE ticker IS NOT NULL AND date IS NOT NULL)
SELECT d.ticker, d.date, d.posts, CAST(coalesce(sum(past.posts), 0) AS BIGINT) AS prior_posts,
       d.sentiment_polarity
FROM daily AS d
LEFT JOIN daily AS past ON past.ticker = d.ticker AND d.date - past.date BETWEEN 1 AND 30
GROUP BY ALL
HAVING d.posts >= 5 AND 30 * d.posts >= 4 * prior_posts
