-- Recent return, volatility, posts and smoothed polarity of each bar.
WITH returns AS (
    SELECT *,
           CASE WHEN ohlc > 0 AND lag(ohlc) OVER series > 0
                THEN ohlc / lag(ohlc) OVER series - 1 END AS return_1,
           CASE WHEN ohlc > 0 AND lag(ohlc, 5) OVER series > 0
                THEN ohlc / lag(ohlc, 5) OVER series - 1 END AS return_5
    FROM {{feature_view}}
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, return_1, return_5,
       stddev_samp(return_1) OVER (bars ROWS 19 PRECEDING) AS volatility_20,
       CAST(sum(posts) OVER (bars ROWS 4 PRECEDING) AS BIGINT) AS posts_5,
       list_reduce(
           list(sentiment_polarity) OVER bars, lambda smooth, today: 0.75 * smooth + 0.25 * today
       ) AS smooth_polarity
FROM returns
WINDOW bars AS (PARTITION BY ticker ORDER BY date)
