-- The rows that the daily load inserts, and the ten stored before them for each ticker.
WITH marked AS (
    SELECT loaded.*, CASE WHEN stored.ticker IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM {{refresh_price_history}} AS loaded
    LEFT JOIN (SELECT DISTINCT ticker, date FROM price_history) AS stored USING (ticker, date)
)
SELECT ticker, date, action, ohlc, dollar_volume, one_wk_avg, two_wk_avg, two_wk_vol
FROM marked
WHERE ticker IN (SELECT ticker FROM marked WHERE action = 'insert')
QUALIFY action = 'insert' OR row_number() OVER (PARTITION BY ticker, action ORDER BY date DESC) <= 10
