-- One bar per ticker and day, with its mean price and dollar volume.
SELECT ticker, date, open, high, low, close, volume,
       (open + high + low + close) / 4 AS ohlc,
       (open + high + low + close) * volume / 4 AS dollar_volume
FROM price_history
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST
) = 1
