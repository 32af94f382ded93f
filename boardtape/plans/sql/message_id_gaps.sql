-- The runs of absent and of pending ids.
WITH runs AS (
    SELECT 'absent' AS kind, message_id + 1 AS first_id,
           lead(message_id) OVER (ORDER BY message_id) - 1 AS last_id
    FROM messages
    UNION ALL
    SELECT 'pending', min(message_id), max(message_id)
    FROM (
        SELECT *, message_id - row_number() OVER (ORDER BY message_id) AS run
        FROM {{pending_messages}}
    )
    GROUP BY run
)
SELECT *, last_id - first_id + 1 AS id_count FROM runs WHERE last_id >= first_id
