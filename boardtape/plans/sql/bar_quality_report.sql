-- The faults of each ticker-day, and how many rows show them.
WITH faults AS (
    SELECT ticker, date, unnest([
        CASE WHEN copies > 1 THEN 'conflict' END,
        CASE WHEN open + high + low + close + volume IS NULL THEN 'missing' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high < open OR high < low OR high < close OR low > open OR low > close
             THEN 'out_of_range' END
    ]) AS fault
    FROM (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS copies FROM price_history)
)
SELECT ticker, date, fault, count(*) AS bad_rows FROM faults WHERE fault IS NOT NULL GROUP BY ALL
