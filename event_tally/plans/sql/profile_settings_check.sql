-- Validity and effective grace of each counting job profile.
SELECT profile, problem IS NULL AS valid, problem,
       window_step_ms < window_size_ms AS hopping,
       coalesce(grace_ms, greatest(86400000, window_size_ms) - window_size_ms) AS effective_grace_ms
FROM (
  SELECT *, CASE WHEN window_size_ms <= 0 THEN 'bad_size'
                 WHEN window_step_ms <= 0 THEN 'bad_step'
                 WHEN window_step_ms > window_size_ms THEN 'step_above_size'
                 WHEN grace_ms < 0 THEN 'bad_grace'
                 WHEN reset_offset NOT IN ('latest', 'earliest') THEN 'bad_reset' END AS problem
  FROM job_profiles)
