-- The fetched records, typed.
SELECT * EXCLUDE (payload, known) FROM {{typed_payloads}}
