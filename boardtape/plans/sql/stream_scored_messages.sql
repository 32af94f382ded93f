-- Each live message that has a text, scored from it and tagged with its board's ticker.
SELECT message_id, ticker, message_date, scored.sentiment_polarity, scored.sentiment_subjectivity
FROM messages
JOIN {{score_sentiment}} AS scored USING (message_id)
LEFT JOIN symbols USING (board_code)
WHERE messages.status = 'Active'
