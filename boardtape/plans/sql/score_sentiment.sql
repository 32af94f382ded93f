-- The mean scores of each text's listed words.
SELECT message_id, count(polarity) AS matched_words,
       coalesce(avg(polarity), 0) AS sentiment_polarity,
       coalesce(avg(subjectivity), 0) AS sentiment_subjectivity
FROM message_texts
LEFT JOIN {{text_words}} USING (message_id)
GROUP BY message_id
