-- The log after each pending message has taken its newest usable payload.
SELECT message_id,
       if('status' IN known, p.status, m.status) AS status,
       if('board_code' IN known, p.board_code, m.board_code) AS board_code,
       if('message_date' IN known, p.message_date, m.message_date) AS message_date,
       if('sentiment_polarity' IN known, p.sentiment_polarity, m.sentiment_polarity)
           AS sentiment_polarity,
       if('sentiment_subjectivity' IN known, p.sentiment_subjectivity, m.sentiment_subjectivity)
           AS sentiment_subjectivity,
       if(known IS NULL, updated_date, TIMESTAMPTZ '2021-12-15 20:00:00+00') AS updated_date
FROM messages AS m
LEFT JOIN {{applied_payloads}} AS p USING (message_id)
