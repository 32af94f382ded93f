-- Surges of posts that come with a further signal.
WITH sources AS (
    SELECT ticker, date, 1 AS post, sentiment_polarity AS polarity FROM {{counted_messages}}
    UNION ALL BY NAME
    SELECT to_ticker AS ticker, date, 1 AS mention FROM {{cashtag_mentions}}
    UNION ALL BY NAME
    SELECT ticker, date, ohlc, dollar_volume FROM {{bar_metrics}}
), days AS (
    SELECT ticker, date, count(post) AS posts, count(mention) AS mentions, sum(polarity) AS tone,
           nullif(count(polarity), 0) AS scored, max(ohlc) AS price, max(dollar_volume) AS volume
    FROM sources
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT *, coalesce(sum(posts) OVER past, 0) / 30 AS usual_posts,
           coalesce(sum(mentions) OVER past, 0) / 30 AS usual_mentions,
           coalesce(sum(tone) OVER past / sum(scored) OVER past, 0) AS usual_tone,
           avg(volume) OVER past AS usual_volume, avg(price) OVER past AS usual_price
    FROM days
    WINDOW past AS (
        PARTITION BY ticker ORDER BY date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
    QUALIFY date - min(date) OVER (PARTITION BY ticker) >= 30
), measured AS (
    SELECT ticker, date, posts, mentions,
           (posts - usual_posts) / sqrt(usual_posts + 1) AS post_surge,
           tone / scored - usual_tone AS tone_lift,
           (mentions - usual_mentions) / sqrt(usual_mentions + 1) AS mention_surge,
           if(volume > 0 AND usual_volume > 0, volume / usual_volume, NULL) AS volume_ratio,
           if(price > 0 AND usual_price > 0, price / usual_price, NULL) AS price_ratio,
           [
               if(round(tone_lift, 9) >= 0.2, 'tone', NULL), if(mention_surge >= 1.5, 'mentions', NULL),
               if(volume_ratio >= 2, 'volume', NULL), if(price_ratio >= 1.25, 'price', NULL)
           ] AS raised
    FROM usual
)
SELECT * EXCLUDE (raised), CAST(list_count(raised) AS INTEGER) AS signal_count,
       array_to_string(raised, ',') AS signals
FROM measured
WHERE posts >= 3 AND post_surge >= 2 AND list_count(raised) >= 1
