-- The priced over-the-counter tickers and their shards.
SELECT ticker, min(symbol_id) AS symbol_id, CAST(min(symbol_id) % 4 AS INTEGER) AS shard
FROM symbols
WHERE exchange = 'usotc' AND price_data_available AND ticker IS NOT NULL
GROUP BY ticker
