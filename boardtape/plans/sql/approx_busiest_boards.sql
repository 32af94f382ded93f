-- The boards with a thousandth or more of a month's posts.
SELECT CAST(date_trunc('month', message_date) AS DATE) AS month_start, board_code,
       count(*) AS estimated_posts,
       CAST(sum(count(*)) OVER (PARTITION BY month_start) AS BIGINT) AS month_posts
FROM messages
WHERE message_date IS NOT NULL AND board_code != ''
GROUP BY month_start, board_code
QUALIFY estimated_posts * 1000 >= month_posts
