-- The boards after failed price fetches are recorded.
SELECT * REPLACE (
    CASE WHEN ticker IN (SELECT ticker FROM fetch_failures) THEN false
         ELSE price_data_available END AS price_data_available
)
FROM symbols
