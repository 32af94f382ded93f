-- Posts, boards and tone by exchange and month, with subtotals and a total.
SELECT ['exchange_month', 'exchange', 'month', 'total'][grouping(exchange, month_start) + 1] AS grain,
       exchange, month_start, count(*) AS posts, count(DISTINCT board_code) AS boards,
       avg(sentiment_polarity) AS mean_polarity
FROM (SELECT *, CAST(date_trunc('month', message_date) AS DATE) AS month_start FROM messages)
JOIN symbols USING (board_code)
WHERE message_date IS NOT NULL
GROUP BY CUBE (exchange, month_start)
