-- The queue of boards without a ticker.
SELECT board_code, 'https://boards.example/' || board_code AS url, created_date,
       rank() OVER (ORDER BY created_date DESC NULLS FIRST) AS queue_rank
FROM symbols
WHERE ticker IS NULL
