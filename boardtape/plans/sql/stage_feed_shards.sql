-- The feed rows of the ticker universe, each with its shard.
SELECT shard, feed.*,
       (open + high + low + close) / 4 AS ohlc,
       (open + high + low + close) * volume / 4 AS dollar_volume
FROM {{feed_without_nan}} AS feed
JOIN {{ticker_universe}} USING (ticker)
