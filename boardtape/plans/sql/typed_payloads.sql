-- Every payload with its known keys and their typed values.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN payload END AS object
    FROM message_payloads
), texts AS (
    SELECT *,
           list_sort(list_intersect(json_keys(object), [
               'status', 'board_code', 'message_date', 'sentiment_polarity', 'sentiment_subjectivity'
           ])) AS known,
           object ->> 'message_date' AS posted,
           object ->> 'sentiment_polarity' AS polarity,
           object ->> 'sentiment_subjectivity' AS subjectivity,
           '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' AS number
    FROM objects
)
SELECT message_id, fetched_at,
       CASE WHEN object IS NULL THEN 'malformed' WHEN known = [] THEN 'empty'
            ELSE 'usable' END AS outcome,
       coalesce(array_to_string(known, ','), '') AS present_keys,
       object ->> 'status' AS status,
       object ->> 'board_code' AS board_code,
       CASE WHEN regexp_full_match(posted, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN CAST(try_strptime(posted, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS message_date,
       CASE WHEN regexp_full_match(polarity, number) AND isfinite(try_cast(polarity AS DOUBLE))
            THEN try_cast(polarity AS DOUBLE) END AS sentiment_polarity,
       CASE WHEN regexp_full_match(subjectivity, number) AND isfinite(try_cast(subjectivity AS DOUBLE))
            THEN try_cast(subjectivity AS DOUBLE) END AS sentiment_subjectivity,
       payload, known
FROM texts
