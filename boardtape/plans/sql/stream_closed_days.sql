-- The closed ticker-days, counting the messages fetched before each closed.
SELECT ticker, date, avg(sentiment_polarity) AS sentiment_polarity,
       avg(sentiment_subjectivity) AS sentiment_subjectivity, count(*) AS posts
FROM {{counted_messages}}
WHERE ticker IS NOT NULL AND CAST(updated_date AS DATE) < date + 2
  AND date + 2 <= (SELECT CAST(max(updated_date) AS DATE) FROM messages)
GROUP BY ticker, date
