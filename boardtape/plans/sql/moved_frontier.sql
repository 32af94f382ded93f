-- The newest message id known after one look at the probes.
SELECT coalesce(max(message_id), {{stored_frontier}}) AS frontier
FROM (SELECT *, message_id - {{stored_frontier}} AS ahead FROM id_probes)
WHERE status = 'Active' AND 1 IN (ahead // 100, ahead // 1000, ahead // 10000)
