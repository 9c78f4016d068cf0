-- Every study's counts and best trial.
WITH counts AS (
    SELECT study_id, study_name, count(trial_id) AS n_trials, count(*) FILTER (state = 'COMPLETE') AS n_complete,
           count(*) FILTER (state = 'PRUNED') AS n_pruned
    FROM studies LEFT JOIN trials USING (study_id)
    GROUP BY ALL
),
best AS (
    SELECT *
    FROM trials
    WHERE state = 'COMPLETE' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY value, trial_number) = 1
)
SELECT counts.*, trial_number AS best_trial_number, value AS best_value,
       params.lr, params.bs, params.wd, params.nhl, params.nhu, params.width, params.dropout
FROM counts LEFT JOIN best USING (study_id)
