-- How often one ticker's boards mention another.
SELECT from_ticker, to_ticker, count(*) AS mentions FROM {{cashtag_mentions}} GROUP BY ALL
