-- Each month's messages by what keeps them out of the daily table.
SELECT CAST(date_trunc('month', message_date) AS DATE) AS month_start,
       CASE WHEN m.board_code IS NULL THEN 'no_board'
            WHEN s.board_code IS NULL THEN 'unknown_board'
            WHEN s.ticker IS NULL THEN 'unresolved'
            WHEN exchange IS DISTINCT FROM 'usotc' THEN 'other_exchange'
            WHEN message_date IS NULL THEN 'no_date'
            WHEN days.date IS NULL THEN 'no_bar'
            ELSE 'used' END AS outcome,
       count(*) AS message_count
FROM messages AS m
LEFT JOIN symbols AS s USING (board_code)
LEFT JOIN (SELECT DISTINCT ticker, date FROM price_history) AS days
       ON days.ticker = s.ticker AND days.date = CAST(message_date AS DATE)
GROUP BY ALL
