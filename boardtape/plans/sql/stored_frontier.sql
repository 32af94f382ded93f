-- The newest message id known before a run.
SELECT coalesce(max(value_int), 0) AS frontier FROM job_parameters WHERE name = 'max_post_number'
