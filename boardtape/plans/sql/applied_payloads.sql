-- The newest usable payload of each pending message.
SELECT *
FROM {{typed_payloads}}
SEMI JOIN {{pending_messages}} USING (message_id)
WHERE outcome = 'usable'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY fetched_at DESC, payload DESC) = 1
