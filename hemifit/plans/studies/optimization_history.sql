-- The running best of each study's complete trials.
WITH running AS (
    SELECT study_id, trial_number, value, min(value) OVER (PARTITION BY study_id ORDER BY trial_number) AS best_so_far
    FROM trials
    WHERE state = 'COMPLETE' AND isfinite(value)
)
SELECT *, best_so_far IS DISTINCT FROM lag(best_so_far) OVER (PARTITION BY study_id ORDER BY trial_number) AS improved
FROM running
