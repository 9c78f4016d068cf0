-- Each study's counts and best trial once all messages have arrived.
WITH numbered AS (
    SELECT *, state IN ('COMPLETE', 'PRUNED', 'FAIL') AS finished,
           row_number() OVER (PARTITION BY trial_id ORDER BY updated_at, update_id) AS turn
    FROM trial_updates
),
winners AS (
    SELECT trial_id, study_id, trial_number, state, value, start_ts, end_ts, params
    FROM numbered
    WHERE trial_id NOT IN (SELECT trial_id FROM trials WHERE state IN ('COMPLETE', 'PRUNED', 'FAIL'))
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY finished DESC, if(finished, turn, -turn)) = 1
),
merged AS (
    SELECT *, if(trial_id IN (SELECT trial_id FROM trials), 'updated', 'inserted') AS action FROM winners
    UNION ALL
    SELECT *, 'kept' FROM trials WHERE trial_id NOT IN (SELECT trial_id FROM winners)
),
best AS (
    SELECT *
    FROM merged
    WHERE state = 'COMPLETE' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY value, trial_number) = 1
),
counts AS (
    SELECT study_id, count(*) FILTER (state = 'COMPLETE') AS n_complete, count(*) FILTER (state = 'PRUNED') AS n_pruned,
           count(*) FILTER (state = 'FAIL') AS n_failed, count(*) - n_complete - n_pruned - n_failed AS n_open
    FROM merged
    GROUP BY study_id
)
SELECT counts.*, value AS best_value, trial_number AS best_trial_number FROM counts LEFT JOIN best USING (study_id)
