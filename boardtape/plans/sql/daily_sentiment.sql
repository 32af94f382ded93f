-- Posts, mean scores and rank per ticker and day.
SELECT ticker, date, avg(sentiment_polarity) AS sentiment_polarity,
       avg(sentiment_subjectivity) AS sentiment_subjectivity, count(*) AS posts,
       rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS daily_ranking
FROM {{counted_messages}}
GROUP BY ticker, date
