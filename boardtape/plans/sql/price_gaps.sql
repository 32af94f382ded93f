-- Successive days of a ticker with other tickers' trading days between them.
SELECT ticker, lag(date) OVER series AS date_before, date AS date_after,
       day_number - lag(day_number) OVER series - 1 AS missing_days
FROM (
    SELECT DISTINCT ticker, date, dense_rank() OVER (ORDER BY date) AS day_number FROM price_history
)
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY missing_days > 0
