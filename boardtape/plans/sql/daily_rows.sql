-- The daily table, apart from its freely chosen row ids.
SELECT * FROM {{feature_view}} LEFT JOIN {{target_view}} USING (ticker, date)
