-- The runs that it takes for the log to reach the newest probed message.
WITH RECURSIVE runs AS (
    SELECT 0 AS run_number, {{stored_frontier}} AS frontier,
           coalesce(max(message_id), 0) AS last_before, coalesce(max(message_id), 0) AS last_after
    FROM messages
    UNION ALL
    SELECT run_number + 1, moved, last_after, greatest(last_after, least(moved, last_after + 10000))
    FROM (
        SELECT *, (
            SELECT coalesce(max(message_id), frontier)
            FROM (SELECT *, message_id - frontier AS ahead FROM id_probes)
            WHERE status = 'Active' AND 1 IN (ahead // 100, ahead // 1000, ahead // 10000)
        ) AS moved
        FROM runs
    )
    WHERE moved > frontier OR moved > last_after
)
SELECT run_number, frontier,
       CASE WHEN last_after > last_before THEN last_before + 1 END AS first_stub,
       CASE WHEN last_after > last_before THEN last_after END AS last_stub
FROM runs
WHERE run_number > 0
