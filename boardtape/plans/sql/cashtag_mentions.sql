-- Each message and other known ticker whose cashtag it carries.
SELECT DISTINCT message_id, CAST(message_date AS DATE) AS date, ticker AS from_ticker, to_ticker
FROM (
    SELECT message_id,
           lower(unnest(regexp_extract_all(body, '\$([A-Za-z]+(\.[A-Za-z]+)*)', 1))) AS to_ticker
    FROM message_texts
)
JOIN messages USING (message_id)
JOIN symbols USING (board_code)
WHERE ticker != to_ticker AND to_ticker IN (SELECT ticker FROM symbols)
