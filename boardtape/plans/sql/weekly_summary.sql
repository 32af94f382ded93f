-- One bar per ticker and week, with the week's posts.
WITH weeks AS (
    SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS bars,
           arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM {{bar_metrics}}
    GROUP BY ALL
), talk AS (
    SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS posts,
           avg(sentiment_polarity) AS sentiment_polarity
    FROM {{counted_messages}}
    GROUP BY ALL
)
SELECT weeks.*, coalesce(posts, 0) AS posts, sentiment_polarity
FROM weeks
LEFT JOIN talk USING (ticker, week_start)
