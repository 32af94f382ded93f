-- The correlation of a bar's posts with the return some bars earlier or later.
WITH bars AS (
    SELECT ticker, posts, row_number() OVER series AS bar,
           ln(if(ohlc > 0, ohlc, NULL) / lag(if(ohlc > 0, ohlc, NULL)) OVER series) AS gain
    FROM {{feature_view}}
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), paired AS (
    SELECT bar_offset, origin.posts, bars.gain
    FROM (SELECT *, unnest(range(-5, 6)) AS bar_offset FROM bars) AS origin
    JOIN bars ON bars.ticker = origin.ticker AND bars.bar = origin.bar + bar_offset
)
SELECT CAST(bar_offset AS INTEGER) AS bar_offset, count(gain) AS pairs,
       nullif(corr(posts, gain), 'NaN'::DOUBLE) AS correlation
FROM range(-5, 6) AS offsets(bar_offset)
LEFT JOIN paired USING (bar_offset)
GROUP BY 1
