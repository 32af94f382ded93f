-- The price feed with NaN prices as null.
SELECT ticker, date, nullif(open, 'NaN'::DOUBLE) AS open, nullif(high, 'NaN'::DOUBLE) AS high,
       nullif(low, 'NaN'::DOUBLE) AS low, nullif(close, 'NaN'::DOUBLE) AS close, volume, fetched_at
FROM price_feed
