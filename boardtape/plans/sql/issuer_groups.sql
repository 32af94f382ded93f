-- Boards connected by chains of equal tickers or board ids.
WITH RECURSIVE links AS (
    SELECT a.symbol_id AS one, b.symbol_id AS other
    FROM symbols AS a JOIN symbols AS b ON a.ticker = nullif(b.ticker, '')
    UNION
    SELECT a.symbol_id, b.symbol_id
    FROM symbols AS a JOIN symbols AS b ON a.board_id = nullif(b.board_id, '')
), reach AS (
    SELECT symbol_id, symbol_id AS reached FROM symbols
    UNION
    SELECT symbol_id, other FROM reach JOIN links ON one = reached
)
SELECT symbol_id, board_code, group_id, count(*) OVER issuer AS group_boards,
       CAST(coalesce(sum(posts) OVER issuer, 0) AS BIGINT) AS group_posts
FROM symbols
JOIN (SELECT symbol_id, min(reached) AS group_id FROM reach GROUP BY ALL) USING (symbol_id)
LEFT JOIN (SELECT board_code, count(*) AS posts FROM messages GROUP BY ALL) USING (board_code)
WINDOW issuer AS (PARTITION BY group_id)
