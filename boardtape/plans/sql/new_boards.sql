-- The boards that applied payloads name for the first time, apart from their freely chosen ids.
WITH codes AS (
    SELECT DISTINCT board_code,
           CASE WHEN contains(board_code, '-') THEN string_split(board_code, '-') END AS tokens
    FROM {{applied_payloads}}
    ANTI JOIN symbols USING (board_code)
    WHERE board_code != ''
)
SELECT tokens[-2] AS symbol,
       replace(replace(board_code, '-' || tokens[-2] || '-' || tokens[-1], ''), '-', ' ') AS name,
       board_code, tokens[-1] AS board_id, 'active' AS status, NULL::VARCHAR AS exchange,
       NULL::VARCHAR AS ticker, true AS price_data_available,
       TIMESTAMPTZ '2021-12-15 20:00:00+00' AS created_date, NULL::TIMESTAMPTZ AS modified_date
FROM codes
