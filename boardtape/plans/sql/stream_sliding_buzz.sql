-- Tickers with five or more posts in a 24-hour period; periods start every six hours.
SELECT ticker, period_start, count(*) AS posts, avg(sentiment_polarity) AS sentiment_polarity
FROM (
    SELECT *, to_timestamp((floor(epoch(message_date) / 21600) - unnest(range(4))) * 21600)
               AS period_start
    FROM {{counted_messages}}
    WHERE ticker IS NOT NULL AND date IS NOT NULL
)
GROUP BY ticker, period_start
HAVING count(*) >= 5
