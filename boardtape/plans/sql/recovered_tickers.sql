-- Retired or failed over-the-counter tickers with a usable bar fetched after their last failure.
SELECT *
FROM (
    SELECT ticker, count(*) FILTER (NOT price_data_available) AS retired_boards
    FROM symbols
    WHERE exchange = 'usotc'
    GROUP BY ticker
)
LEFT JOIN (SELECT ticker, max(failed_at) AS last_failure FROM fetch_failures GROUP BY ALL) USING (ticker)
JOIN (
    SELECT ticker, max(fetched_at) AS last_delivery, max(date) AS newest_bar
    FROM {{feed_without_nan}}
    WHERE date IS NOT NULL AND close > 0
    GROUP BY ticker
) USING (ticker)
WHERE last_delivery > last_failure OR (last_failure IS NULL AND retired_boards > 0)
