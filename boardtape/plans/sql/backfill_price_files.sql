-- The downloaded bars of days that the history lacks.
SELECT DISTINCT ticker, date, open, high, low, close, volume,
       (open + high + low + close) / 4 AS ohlc,
       (open + high + low + close) * volume / 4 AS dollar_volume
FROM {{read_price_files}}
ANTI JOIN price_history USING (ticker, date)
