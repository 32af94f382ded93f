-- Twelve days before the first unaveraged bar of any ticker that has been averaged.
SELECT min(date) - 12 AS cutoff
FROM price_history
WHERE NOT averaged AND ticker IN (SELECT ticker FROM price_history WHERE averaged)
