-- Each ticker's feed rows by what a load of closed days would do with them.
SELECT feed.ticker,
       CASE WHEN universe.ticker IS NULL THEN 'outside_universe'
            WHEN feed.date IS NULL THEN 'no_date'
            WHEN feed.date >= DATE '2021-12-15' THEN 'unfinished'
            WHEN stored.ticker IS NOT NULL THEN 'stored'
            WHEN feed.date < spans.latest_date THEN 'late'
            ELSE 'fresh' END AS outcome,
       count(*) AS feed_rows, count(DISTINCT feed.date) AS feed_days
FROM price_feed AS feed
LEFT JOIN {{ticker_universe}} AS universe USING (ticker)
LEFT JOIN {{ticker_date_spans}} AS spans USING (ticker)
LEFT JOIN (SELECT DISTINCT ticker, date FROM price_history) AS stored USING (ticker, date)
GROUP BY ALL
