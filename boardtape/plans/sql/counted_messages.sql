-- The messages of over-the-counter boards, with their ticker and UTC day.
SELECT messages.*, ticker, CAST(message_date AS DATE) AS date
FROM messages
JOIN symbols USING (board_code)
WHERE exchange = 'usotc'
