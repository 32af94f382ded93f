-- Words of five or more scored messages, with the stored and the listed polarity.
SELECT word, count(*) AS message_count, avg(sentiment_polarity) AS mean_polarity,
       any_value(polarity) AS lexicon_polarity
FROM (SELECT DISTINCT * FROM {{text_words}})
JOIN messages USING (message_id)
WHERE sentiment_polarity IS NOT NULL
GROUP BY word
HAVING count(*) >= 5
