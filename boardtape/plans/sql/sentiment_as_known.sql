-- Each ticker-day's final sentiment beside that of the messages fetched by its end.
WITH in_time AS (
    SELECT * FROM messages WHERE CAST(updated_date AS DATE) <= CAST(message_date AS DATE)
)
SELECT ticker, date, whole.posts, whole.sentiment_polarity, whole.daily_ranking,
       coalesce(known.posts, 0) AS known_posts, known.sentiment_polarity AS known_polarity,
       known.daily_ranking AS known_ranking
FROM {{daily_sentiment}} AS whole
LEFT JOIN (WITH messages AS (FROM in_time) FROM {{daily_sentiment}}) AS known USING (ticker, date)
WHERE ticker IS NOT NULL AND date IS NOT NULL
