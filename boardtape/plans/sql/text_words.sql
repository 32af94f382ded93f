-- Every occurrence of a word in a message text, lower-cased, with its scores if it is listed.
SELECT *
FROM (
    SELECT message_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{N}]+'))) AS word
    FROM message_texts
)
LEFT JOIN (
    SELECT lower(word) AS word, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity
    FROM lexicon
    GROUP BY 1
) USING (word)
