-- Pearson and Spearman correlation of each feature with the target.
WITH features AS (
    SELECT unnest([
        'ohlc', 'dollar_volume', 'posts', 'sentiment_polarity', 'sentiment_subjectivity',
        'daily_ranking'
    ]) AS feature, unnest(range(6)) AS place
), observed AS (
    SELECT target, unnest([
        ohlc, dollar_volume, posts, sentiment_polarity, sentiment_subjectivity, daily_ranking
    ]) AS value, unnest(range(6)) AS place
    FROM {{daily_rows}}
), ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_target + count(*) OVER by_target) / 2 AS target_rank
    FROM observed
    WHERE value IS NOT NULL AND target IS NOT NULL
    WINDOW by_value AS (PARTITION BY place ORDER BY value),
           by_target AS (PARTITION BY place ORDER BY target)
)
SELECT feature, count(value) AS pairs, nullif(corr(value, target), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(value_rank, target_rank), 'NaN'::DOUBLE) AS spearman
FROM features
LEFT JOIN ranked USING (place)
GROUP BY feature
