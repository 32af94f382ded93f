-- The valid lines of the downloaded price files.
WITH lines AS (
    SELECT file_id, ticker,
           string_split(unnest(regexp_split_to_array(body, '\r?\n')), ',') AS fields
    FROM price_files
)
SELECT file_id, ticker, try_cast(fields[1] AS DATE) AS date,
       try_cast(nullif(fields[2], 'NaN') AS DOUBLE) AS open,
       try_cast(nullif(fields[3], 'NaN') AS DOUBLE) AS high,
       try_cast(nullif(fields[4], 'NaN') AS DOUBLE) AS low,
       try_cast(nullif(fields[5], 'NaN') AS DOUBLE) AS close,
       try_cast(fields[6] AS BIGINT) AS volume
FROM lines
WHERE len(fields) = 6
  AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND date IS NOT NULL
  AND list_bool_and([regexp_full_match(price, '-?\d+(\.\d+)?|NaN|') FOR price IN fields[2:5]])
  AND (fields[6] IN ('', 'NaN') OR (regexp_full_match(fields[6], '-?\d+') AND volume IS NOT NULL))
