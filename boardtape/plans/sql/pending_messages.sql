-- The ids still to fetch.
SELECT message_id FROM messages WHERE status IS NULL
