-- The price history after the daily load.
WITH loaded AS (
    SELECT ticker, date, open, high, low, close, volume FROM price_history
    UNION ALL
    SELECT ticker, date, open, high, low, close, volume
    FROM {{stage_feed_shards}}
    LEFT JOIN {{ticker_date_spans}} USING (ticker)
    WHERE date IS NOT NULL
      AND (latest_date IS NULL OR (date > latest_date AND date < DATE '2021-12-15'))
)
SELECT * FROM (WITH price_history AS (FROM loaded) SELECT * FROM {{averaged_bars}})
