-- The price and volume that follow each bar.
SELECT * EXCLUDE (open, high, low, close, volume) FROM {{averaged_bars}}
