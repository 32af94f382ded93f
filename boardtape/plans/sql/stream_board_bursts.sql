-- Three or more posts on a board with no pause over 30 minutes.
WITH pauses AS (
    SELECT board_code, message_date,
           epoch_us(message_date)
           - lag(epoch_us(message_date)) OVER (PARTITION BY board_code ORDER BY message_date) AS pause
    FROM messages
    WHERE message_date IS NOT NULL AND board_code != ''
), runs AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
               OVER (PARTITION BY board_code ORDER BY message_date) AS run
    FROM pauses
)
SELECT board_code, min(message_date) AS first_post, max(message_date) AS last_post, count(*) AS posts
FROM runs
GROUP BY board_code, run
HAVING count(*) >= 3
