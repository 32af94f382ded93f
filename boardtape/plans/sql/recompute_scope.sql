-- The days due for new averages under the table-wide cutoff.
SELECT *
FROM (
    SELECT DISTINCT ticker, date, bool_or(averaged) OVER (PARTITION BY ticker) AS backfilled,
           {{recompute_cutoff}} AS cutoff
    FROM price_history
)
WHERE NOT backfilled OR date > cutoff
