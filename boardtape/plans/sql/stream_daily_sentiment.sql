-- However late messages come, the stream ends at the dated rows of the batch result.
SELECT * FROM {{daily_sentiment}} WHERE date IS NOT NULL
