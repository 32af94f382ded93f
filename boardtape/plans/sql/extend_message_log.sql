-- The log with stubs for up to 10,000 further ids.
WITH last AS (SELECT coalesce(max(message_id), 0) AS id FROM messages)
SELECT * FROM messages
UNION ALL BY NAME
SELECT unnest(generate_series(id + 1, least({{moved_frontier}}, id + 10000))) AS message_id FROM last
