-- The dates that each ticker's prices cover.
SELECT ticker, min(date) AS first_date, max(date) AS latest_date, count(DISTINCT date) AS bars,
       CAST(max(max(date)) OVER () - max(date) AS INTEGER) AS days_behind
FROM price_history
GROUP BY ticker
