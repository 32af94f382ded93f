-- The live messages whose missing scores can be taken from their text.
SELECT message_id, status, board_code, message_date,
       coalesce(m.sentiment_polarity, scored.sentiment_polarity) AS sentiment_polarity,
       coalesce(m.sentiment_subjectivity, scored.sentiment_subjectivity) AS sentiment_subjectivity,
       TIMESTAMPTZ '2021-12-15 20:00:00+00' AS updated_date
FROM messages AS m
JOIN message_texts USING (message_id)
JOIN {{score_sentiment}} AS scored USING (message_id)
WHERE status = 'Active' AND body IS NOT NULL
  AND (m.sentiment_polarity IS NULL OR m.sentiment_subjectivity IS NULL)
