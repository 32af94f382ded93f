-- The fields in which the newest feed bar differs from the stored one.
WITH newest AS (
    SELECT * FROM {{feed_without_nan}}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY fetched_at DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
), fields AS (
    SELECT ticker, date, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([s.open, s.high, s.low, s.close, s.volume]) AS stored_value,
           unnest([n.open, n.high, n.low, n.close, n.volume]) AS feed_value
    FROM newest AS n
    JOIN {{bar_metrics}} AS s USING (ticker, date)
)
SELECT * FROM fields WHERE stored_value IS DISTINCT FROM feed_value
