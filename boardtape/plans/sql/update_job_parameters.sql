-- The progress marks after an update.
SELECT name,
       CASE WHEN name = 'max_post_number' THEN {{moved_frontier}} ELSE value_int END AS value_int,
       CASE WHEN name = 'ticker_recent_date' THEN {{recompute_cutoff}}
            ELSE value_date END AS value_date
FROM job_parameters
